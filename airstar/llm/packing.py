"""Packing documents into training sequences of a fixed number of tokens.

Best fit by sum of squares: a piece goes where the squared counts of open
sequences per remaining gap become smallest.  That keeps all gaps about equally
frequent, so later pieces find one that they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.texts import document_texts
from airstar.llm.tokens import encoded, vocabulary
from airstar.sources.tables import read_table

SEQUENCE = 4096
END_ID = 1
GROUP = 50_000   # documents packed together; a group leaves a few sequences unfilled
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed from the longest to the shortest."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by gap
    counts, used = np.zeros(size + 1, np.int64), 0
    for place, length in zip(order.tolist(), lengths[order].tolist()):
        # The change in squares, halved: a gap loses a sequence and a smaller one gains it.
        change = counts[:size - length + 1] - counts[length:]
        change[0] = -counts[length]                  # filled up, no gap remains
        change[counts[length:] == 0] = size * len(lengths)
        gap = length + int(change.argmin()) if len(change) else size
        if change[gap - length] > (counts[size - length] if length < size else 0):
            gap = size
        if gap == size:
            own, used = used, used + 1
        else:
            own = gaps[gap].pop()
            counts[gap] -= 1
        sequence[place], offset[place] = own, size - gap
        if gap > length:
            gaps[gap - length].append(own)
            counts[gap - length] += 1
    return sequence, offset


def _pieces(definition: str, end_id: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [x.split()[0] for x in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, rows = batch.column("doc_id").to_pylist(), []
            for row, ids in encoded(definition, batch.column("text"), end_id):
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size]
                    rows.append((docs[row], piece, start, len(part), zlib.crc32(part.astype("<u4"))))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if k == 1 else pa.int64())
                                              for k, x in enumerate(columns)], names)
    return run


def pack_documents(docs: DataFrame, definition: str, end_id: int = END_ID, size: int = SEQUENCE,
                   group: int = GROUP) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset`` in it.

    Documents are encoded with the tokenizer that ``definition`` describes and end
    in ``end_id``.  Only those longer than ``size`` tokens are cut.  Groups of about
    ``group`` documents, chosen by hash, are packed side by side.

    A null or empty text is a piece of one token, the end id.  Every row counts as
    a document, also with a null or repeated ``doc_id``.  An empty table gives an
    empty one.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    groups = -(-docs.count() // group) or 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), size)
        return rows.assign(sequence_id=sequence * groups + rows["group"], offset=offset).drop(columns="group")

    return (document_texts(docs).mapInArrow(_pieces(definition, end_id, size), PIECES)
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, f"{PIECES}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary())

"""Removing later copies of repeated byte strings, by longest-previous-factor arrays.

The longest previous factor of a position is the longest string starting there
that also starts earlier.  In suffix order it is shared with the nearest smaller
position before or after, so two neighbours tell it without any search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.repeats import LARGE_GROUP, repeated_spans
from airstar.llm.texts import byte_units, distinct_documents
from airstar.sources.tables import read_table

WINDOW = 100
GRAM = 24
REMOVALS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _nearest_smaller(positions: np.ndarray) -> np.ndarray:
    """For each rank the nearest rank before it with a smaller position, or -1."""
    found = np.arange(len(positions)) - 1
    open_ranks = np.flatnonzero((found >= 0) & (positions[found] > positions))
    while len(open_ranks):
        found[open_ranks] = found[found[open_ranks]]
        near = found[open_ranks]
        open_ranks = open_ranks[(near >= 0) & (positions[near] > positions[open_ranks])]
    return found


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Length of the longest start of each suffix with which an earlier one starts too.

    ``suffixes`` has a row of bytes for each position, in ascending order of
    position; lengths are counted up to the width of the rows.
    """
    count, width = suffixes.shape
    if not count:
        return np.zeros(0, np.int64)
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    before = _nearest_smaller(order)
    after = count - 1 - _nearest_smaller(order[::-1])[::-1]
    longest = np.zeros(count, np.int64)
    for near, there in ((before, before >= 0), (after, after < count)):
        own, other = order[there], order[near[there]]
        differ = suffixes[own] != suffixes[other]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        longest[own] = np.maximum(longest[own], common)
    return longest


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in REMOVALS.split(", ")]
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans").to_pylist()):
            data = text.as_buffer()
            end, parts, runs = 0, [], 0
            for at, until in sorted((x["at"], x["until"]) for x in spans or ()):
                if at > end or not runs:
                    parts.append(memoryview(data)[end:at])
                    runs += 1
                end = max(end, until)
            parts.append(memoryview(data)[end:])
            kept = b"".join(parts)
            rows.append((doc, data.size, data.size - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)] if rows else
                                         [pa.array([], t) for t in (pa.int64(),) * 4 + (pa.string(), pa.binary())], names)


def remove_later_copies(docs: DataFrame, window: int = WINDOW, gram: int = GRAM,
                        large_group: int = LARGE_GROUP) -> DataFrame:
    """Each document without the bytes of ``window``-byte strings that also start earlier.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in the
    same one.  Strings are judged on the input; matches never cross documents.
    ``kept`` has the remaining bytes, ``n_spans`` counts the removed runs.

    A null or empty text gives a row of zeros; rows without a ``doc_id`` are left
    out; rows with the same ``doc_id`` count as one (see ``distinct_documents``);
    an empty table gives an empty one.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    docs = distinct_documents(docs)
    spans = repeated_spans(docs, byte_units, np.uint8, window, gram, True,
                           lambda suffixes: longest_previous_factors(suffixes) >= suffixes.shape[1],
                           large_group)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "until")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_removed, REMOVALS)


def later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document, with a digest of what is left."""
    return remove_later_copies(read_table(spark, data_dir, "documents")).drop("kept")

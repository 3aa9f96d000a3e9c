"""Removing passages that stand in a corpus more than once, by suffix trees.

Two suffixes that share their first ``window`` words meet in an inner node of
the suffix tree at least that deep.  Trees are grown from the top: suffixes are
parted by longer and longer prefixes, and those alone under theirs are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.repeats import LARGE_GROUP, repeated_spans
from airstar.llm.texts import blocks, distinct_documents, word_bounds, word_units
from airstar.sources.tables import read_table

WINDOW = 35
GRAM = 10
REMOVALS = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def under_deep_nodes(suffixes: np.ndarray) -> np.ndarray:
    """Whether each suffix shares all its words with another one.

    ``suffixes`` has a row of word hashes for each suffix, up to the depth that counts.
    """
    alive, node = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for depth in range(suffixes.shape[1]):
        word = suffixes[alive, depth]
        order = np.lexsort((word, node))
        alive, node, word = alive[order], node[order], word[order]
        new = np.ones(len(order), bool)
        new[1:] = (node[1:] != node[:-1]) | (word[1:] != word[:-1])
        node = np.cumsum(new)
        inner = ~(new & np.append(new[1:], True))
        alive, node = alive[inner], node[inner]
        if not len(alive):
            break
    found = np.zeros(len(suffixes), bool)
    found[alive] = True
    return found


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in REMOVALS.split(", ")]
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        columns: list[list] = [[], [], [], []]
        for row, data, offsets in blocks(batch.column("text")):
            starts, ends, words = word_bounds(data, offsets)
            keep = np.ones(len(starts), bool)
            for k in range(len(words) - 1):
                for span in spans[row + k] or ():
                    keep[words[k] + span["at"]:words[k] + span["until"]] = False
            kept_words = np.append(0, np.cumsum(keep))[words]
            # The kept words of the block, each followed by one space.
            sizes = (ends - starts)[keep] + 1
            line = np.full(sizes.sum(), 32, np.uint8)
            places = np.append(0, np.cumsum(sizes))
            inner = np.ones(len(line), bool)
            inner[places[1:] - 1] = False
            turns = np.zeros(len(data) + 1, np.int8)
            turns[starts[keep]] += 1
            np.subtract.at(turns, ends[keep], 1)
            line[inner] = data[np.cumsum(turns[:-1]).astype(bool)]
            line = line.tobytes()
            for k in range(len(words) - 1):
                low, high = places[kept_words[k]], places[kept_words[k + 1]]
                kept = line[low:max(high - 1, low)]
                total = int(words[k + 1] - words[k])
                for column, value in zip(columns, (total, total - int(kept_words[k + 1] - kept_words[k]),
                                                   hashlib.sha256(kept).hexdigest(), kept)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.string()), pa.array(columns[3], pa.binary()).cast(pa.string())], names)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM,
                             large_group: int = LARGE_GROUP) -> DataFrame:
    """Each document without the words of ``window``-word passages that also stand elsewhere.

    Elsewhere means anywhere else, the same document included, so no copy stays.
    Passages are judged on the input and never cross documents.  ``kept`` has the
    remaining words joined by single spaces.

    A null or blank text gives a row of zeros; rows without a ``doc_id`` are left
    out; rows with the same ``doc_id`` count as one (see ``distinct_documents``);
    an empty table gives an empty one.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    docs = distinct_documents(docs)
    spans = repeated_spans(docs, word_units, np.uint64, window, gram, False,
                           lambda suffixes: under_deep_nodes(np.ascontiguousarray(suffixes).view(np.uint64)), large_group)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "until")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_removed, REMOVALS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document, with a digest of what is left."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")

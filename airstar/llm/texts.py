"""Text columns as numpy arrays: blocks of documents, words and window hashes.

Hashes are 64-bit polynomial sums that wrap, so the hash of any run of units
(bytes or words) is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed, CR.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def document_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the named columns; other columns are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *columns)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each row's offset into them."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``limit`` bytes: first row, bytes, row offsets.

    A row is never divided, so a longer text is a block of its own.
    """
    if not len(texts):
        return
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1, first + 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=8)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    up, down = _powers(max(int(n).bit_length(), 16))
    return up[:n], down[:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with their bits spread, so that any part of them can be used."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def prefix_sums(units: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hash`` takes the hash of any run of units."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(len(units))[0], out=sums[1:])
    return sums


def run_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the units from each start up to each end."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One code for each byte, with the documents' offsets."""
    return _BYTE_CODES[data], offsets


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and each document's offset into the words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):  # words that touch across two documents
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word, with the documents' offsets into them."""
    starts, ends, words = word_bounds(data, offsets)
    return run_hash(prefix_sums(_BYTE_CODES[data]), starts, ends), words


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with one row for each non-null ``doc_id``.

    Of rows with the same ``doc_id`` the one with the least text (in string
    order) stays.  Only ``doc_id`` is read to find out whether there are any.
    """
    docs = document_texts(docs).where("doc_id is not null")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return docs.groupBy("doc_id").agg(F.min("text").alias("text"))

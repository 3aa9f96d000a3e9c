"""Finding benchmark items in documents, also when they were edited.

A copy of an item keeps many short runs of its bytes, however its edits are
spread over its words.  Runs that an item and a document share are counted by how
far into the document they put the item's beginning; where enough of them agree,
the edit distance between the item and that part of the document is computed
exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.texts import blocks, byte_units, document_texts, lower_ascii, prefix_sums, run_hash
from airstar.sources.tables import read_table

EDITS = 0.2              # edits allowed, as a share of the item's bytes
SEED_BYTES = 6           # bytes in a row that place an item
SEED_SHARE = 9           # a copy must keep a seed for so many of an item's bytes beyond the first 48
SHORT, SHORT_SEED = 64, 4   # below so many bytes, seeds are so short that allowed edits can't break too many
SPREAD = 32              # bytes by which the seeds of one copy may disagree on its beginning
NEAR = 128               # beginnings of an item so close together are compared as one place
HITS = 1 << 20           # seeds found that are held at once
TEXT_BYTES, COUNTERS = 1 << 17, 1 << 18   # text that is searched at once, few enough to stay in a processor's cache
PAIRS, WAITING = 4000, 1 << 15   # edit distances computed side by side, and pairs sorted by size for it
FEW = 100                # pairs that are faster one by one
BLOCK_BYTES = 1 << 18    # benchmark text that one pass over the documents looks for
MATCHES = "doc_id long, item_id long, start long, until long, edits long"


def nearest_match(item: bytes, text: bytes) -> tuple[int, int]:
    """Least number of edits between an item and any part of a text, and where that part ends.

    Myers' bit vectors: a column of the distance table is one integer.
    """
    places: dict[int, int] = {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(level | up) & full, up & level
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(same | down | right) & full, right & (same | down)
        best = min(best, (edits, end))
    return best


def least_edits(items: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Least number of edits between each item and any part of its text.

    As ``nearest_match``, for many pairs side by side and 64 rows of the table in a word.
    """
    sizes = np.array([len(x) for x in items])
    words, longest = int(sizes.max() + 63) // 64, max(map(len, texts))
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(x, len(number)) for x in items])
    # Items end at the last bit of the last word.  The rows above them equal every byte, so they stay without edits.
    above = 64 * words - np.array([len(x) for x in number])
    rows = np.arange(64 * words)
    bits = np.uint64(1) << (rows & 63).astype(np.uint64)
    padded = np.add.reduceat(np.where(rows < above[:, None], bits, np.uint64(0)), rows[::64], axis=1).T
    places = np.repeat(padded, 257, axis=1)
    for item, k in number.items():
        at = rows[above[k]:]
        np.bitwise_or.at(places, (at >> 6, k * 257 + np.frombuffer(item, np.uint8).astype(np.int64)), bits[at])
    read = np.full((len(texts), longest), 256, np.int16)  # 256: behind the end, equal to nothing
    for row, text in enumerate(texts):
        read[row, :len(text)] = np.frombuffer(text, np.uint8)
    columns = np.add(read.T, which * 257, order="C")
    one, last = np.uint64(1), np.uint64(63)
    up, down = ~padded[:, which], np.zeros((words, len(items)), np.uint64)
    same, either, right, left = np.empty((4, len(items)), np.uint64)
    more, less = np.empty((2, len(items)), np.uint64)
    edits = sizes.astype(np.uint64)
    best = edits.copy()
    for codes in columns:
        more.fill(0)
        less.fill(0)
        for w in range(words):
            u, d = up[w], down[w]
            places[w].take(codes, out=same, mode="clip")
            np.bitwise_or(same, d, out=either)
            same |= less
            np.bitwise_and(same, u, out=left)
            left += u
            left ^= u
            left |= same
            np.bitwise_or(left, u, out=right)
            np.invert(right, out=right)
            right |= d
            left &= u
            # The two differences to the column before, moved down by a row; their last bits go to the next word.
            np.left_shift(right, one, out=same)
            same |= more
            np.right_shift(right, last, out=more)
            np.left_shift(left, one, out=u)
            u |= less
            np.right_shift(left, last, out=less)
            np.bitwise_and(same, either, out=d)
            either |= same
            np.invert(either, out=either)
            u |= either
        edits += more
        edits -= less
        np.minimum(best, edits, out=best)
    return best.astype(np.int64)


class Benchmark:
    """Items in lower case with the seeds that place them."""

    def __init__(self, rows: list[tuple[int | None, str]], edits: float):
        self.ids = [i for i, _ in rows]
        self.items = [lower_ascii(np.frombuffer(x.encode(), np.uint8)).tobytes() for _, x in rows]
        self.sizes = np.array([len(x) for x in self.items], np.int64)
        self.edits = edits
        self.least = np.ones(len(rows), np.int64)
        self.seeds: dict[int, tuple[np.ndarray, ...]] = {}
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for number, item in enumerate(self.items):
            if item.strip(b" \t\n\v\f\r"):
                size, self.least[number] = self.seed_size(len(item))
                found.setdefault(size, []).append((self.keys(np.frombuffer(item, np.uint8), size), number))
        for size, parts in found.items():
            keys = np.concatenate([k for k, _ in parts])
            numbers = np.repeat(np.array([n for _, n in parts], np.int32), [len(k) for k, _ in parts])
            places = np.concatenate([np.arange(len(k), dtype=np.int32) for k, _ in parts])
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            # A key's first 20 bits say where to look for it among the sorted ones.
            slots = np.searchsorted((keys >> np.uint64(44)).astype(np.int64), np.arange((1 << 20) + 1)).astype(np.int32)
            self.seeds[size] = keys, np.append(first, len(order)), numbers[order], places[order], slots, np.diff(slots) > 0

    def seed_size(self, length: int) -> tuple[int, int]:
        """Bytes in a seed of an item, and how many seeds a copy must keep."""
        if length >= SHORT:
            return SEED_BYTES, (length - 48) // SEED_SHARE
        # Each edit breaks as many seeds as a seed has bytes.
        edits = int(self.edits * length)
        size = max(min(SHORT_SEED, length // (edits + 1)), 1)
        return size, max(length - size + 1 - size * edits, 1)

    @staticmethod
    def keys(data: np.ndarray, size: int) -> np.ndarray:
        starts = np.arange(max(len(data) - size + 1, 0))
        return run_hash(prefix_sums(byte_units(data, starts)[0]), starts, starts + size)

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Document, item and about the first and last beginning, for every place where enough seeds put an item."""
        for size, (keys, firsts, numbers, places, slots, known) in self.seeds.items():
            own = self.keys(data, size)
            slot = (own >> np.uint64(44)).astype(np.int64)
            hit = np.flatnonzero(known.take(slot))
            own, slot = own[hit], slot[hit]
            key = slots.take(slot)
            for _ in range(np.diff(slots).max() - 1):
                key += (keys.take(key) < own) & (key + 1 < slots.take(slot + 1))
            equal = keys.take(key) == own
            hit, key = hit[equal], key[equal]
            document = np.searchsorted(offsets, hit, "right") - 1
            inside = hit + size <= offsets[document + 1]
            hit, key, document = hit[inside], key[inside], document[inside]
            low, count = firsts[key], firsts[key + 1] - firsts[key]
            least = self.least.astype(np.int32)[numbers]
            spread = (numbers.astype(np.int64) * 40503 & COUNTERS - 1).astype(np.int32)
            total = np.cumsum(count)
            cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] + HITS, HITS), "right")) if len(hit) else []

            def placed(first: int, until: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                part = slice(first, until)
                n = count[part]
                seed = np.repeat((low[part] - (np.cumsum(n) - n)).astype(np.int32), n)
                seed += np.arange(len(seed), dtype=np.int32)
                at = np.repeat(hit[part].astype(np.int32), n)
                at -= places.take(seed)
                place = at // SPREAD
                place += spread.take(seed)
                place &= COUNTERS - 1
                return seed, at, place

            # Counters that several places share can only be too high.
            counted, held = np.zeros(COUNTERS, np.int32), None
            parts = list(zip(cuts[:-1], cuts[1:]))
            for part in parts:
                held = placed(*part)
                counted += np.bincount(held[2], minlength=len(counted)).astype(np.int32)
            pairs = counted + np.roll(counted, -1)
            pairs = np.maximum(pairs, np.roll(pairs, 1))
            kept = [np.zeros((3, 0), np.int64)]
            for first, until in reversed(parts):  # the last part is still held
                seed, at, place = held or placed(first, until)
                held = None
                often = np.flatnonzero(pairs.take(place) >= least.take(seed))
                ends = np.cumsum(count[first:until])
                kept.append(np.stack([document[first:until][np.searchsorted(ends, often, "right")], numbers[seed[often]], at[often]]))
            documents, items, at = np.concatenate(kept, axis=1)
            order = np.lexsort((at, items, documents))
            documents, items, at = documents[order], items[order], at[order]
            far = np.arange(len(at)) + self.least[items] - 1
            last = np.minimum(far, len(at) - 1)
            enough = (far < len(at)) & (documents[last] == documents) & (items[last] == items) & (at[last] - at <= SPREAD)
            documents, items, at = documents[enough], items[enough], at[enough]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(documents) != 0) | (np.diff(items) != 0) | (np.diff(at // NEAR) != 0)
            yield documents[new], items[new], at[new], at[np.append(new, True)[1:]]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item number, start, end (bytes, about) and edits of the best match of each item in a text."""
        waiting: list[tuple[int, int, int, bytes]] = []
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, data, offsets in blocks(texts, TEXT_BYTES):
            data = lower_ascii(data)
            for documents, numbers, at, last in self.windows(data, offsets):
                allowed = (self.edits * self.sizes[numbers]).astype(np.int64)
                low = np.maximum(at - allowed, offsets[documents])
                high = np.minimum(last + self.sizes[numbers] + allowed + SPREAD, offsets[documents + 1])
                for d, n, a, b in zip(documents.tolist(), numbers.tolist(), low.tolist(), high.tolist()):
                    waiting.append((n, row + d, a - int(offsets[d]), data[a:b].tobytes()))
                    if len(waiting) == WAITING:
                        self.compare(waiting, best)
                        waiting = []
        self.compare(waiting, best)
        for (d, n), (edits, start, end) in best.items():
            yield d, n, start, end, edits

    def compare(self, pairs: list[tuple[int, int, int, bytes]], best: dict[tuple[int, int], tuple[int, int, int]]) -> None:
        """Puts the matches among pairs of an item and a part of a row (number, row, first byte, bytes) into ``best``."""
        # Pairs of one part cost as much as its largest, so items that need more words than others go apart.
        def words(pair: tuple[int, int, int, bytes]) -> int:
            return len(self.items[pair[0]]) + 63 >> 6

        for _, alike in groupby(sorted(pairs, key=lambda x: (words(x), len(x[3]))), words):
            alike = list(alike)
            for part in (alike[first:first + PAIRS] for first in range(0, len(alike), PAIRS)):
                items, texts = [self.items[n] for n, *_ in part], [x for *_, x in part]
                edits = least_edits(items, texts) if len(part) > FEW else np.array([nearest_match(*x)[0] for x in zip(items, texts)])
                for k in np.flatnonzero(edits <= self.edits * self.sizes[[n for n, *_ in part]]).tolist():
                    n, row, low, text = part[k]
                    least, end = nearest_match(self.items[n], text)
                    found = least, max(low + end - len(self.items[n]), 0), low + end
                    best[row, n] = min(best.get((row, n), found), found)


def _search(items: list[tuple[int | None, str]], edits: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(items, edits)
        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            rows = [(docs[row], benchmark.ids[n], start, end, found)
                    for row, n, start, end, found in benchmark.search(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in list(zip(*rows)) or [()] * 5],
                                             [x.split()[0] for x in MATCHES.split(", ")])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the benchmark items they contain, and how well the best match fits.

    A match is a part of the text within ``edits`` times the item's bytes of edits,
    letters A-Z in any case.  ``start`` and ``until`` are its bytes, the start
    about.  The benchmark (``item_id``, ``text``) is taken in blocks of bounded size,
    one pass over the documents for each.

    Null and blank items and texts match nothing.  Repeated items and rows give
    repeated matches; an empty table on either side gives an empty one.  Further
    columns are ignored.
    """
    docs = document_texts(docs)
    passes, block, size = [], [], 0
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for item_id, text in items:
        if size and size + len(text) > block_bytes:
            passes.append(docs.mapInArrow(_search(block, edits), MATCHES))
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    found = docs.mapInArrow(_search(block, edits), MATCHES)
    for more in passes:
        found = found.unionByName(more)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Rewriting texts so that a model learns to fill in a missing middle.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the
end, behind marks that say which part is which.  Cuts fall between code points.
To find them, UTF-8 is read as 64-bit words: plain arithmetic marks the bytes
that end a code point, eight at a time, running counts lead to the word that
holds the wanted one, and a multiplication finds its byte within the word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.texts import blocks, document_texts
from airstar.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = "1:"        # hashed before the doc_id to draw a document's cuts and form
REORDERED = 90     # per cent of texts that are rewritten
SUFFIX_FIRST = 20  # per cent of those that begin with the suffix

EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

_ONES = np.uint64(0x0101010101010101)   # the lowest bit of each byte of a word
_TOPS = np.uint64(0x8080808080808080)   # the highest
_NAMES = [x.split()[0] for x in EXAMPLES.split(", ")]


class CodePoints:
    """Counts and finds the code points of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        following = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        following[:max(len(data) - 1, 0)] = data[1:]
        words = following.view("<u8")
        # A byte ends a code point unless the next one is 10xxxxxx.
        self.ends = ((~words | (words << np.uint64(1))) & _TOPS) >> np.uint64(7)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.ends), dtype=np.int64))

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, inside = at >> 3, ((at & 7) << 3).astype(np.uint64)
        below = (np.uint64(1) << inside) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & below)

    def end(self, number: np.ndarray) -> np.ndarray:
        """Byte offset behind the code point with each number, counted from 1 (0: offset 0)."""
        wanted = np.maximum(number, 1)
        word = np.searchsorted(self.before, wanted) - 1
        left = (wanted - self.before[word]).astype(np.uint64)
        # Each byte of the product counts the marks up to itself; its top bit then says if they suffice.
        enough = ((self.ends[word] * _ONES | _TOPS) - left * _ONES) & _TOPS
        return np.where(number > 0, 8 * word + 9 - np.bitwise_count(enough), 0)


def _draws(doc_ids: list[int | None], seed: str) -> np.ndarray:
    """Four 32-bit numbers for each document, from a hash of its id (null: no digits)."""
    digests = [hashlib.sha256(f"{seed}{'' if x is None else x}".encode()).digest()[:16] for x in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _rewrite(seed: str, reordered: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            marked = np.zeros(len(texts), bool)
            for mark in marks:
                marked |= pc.match_substring(texts, mark.decode()).to_numpy(zero_copy_only=False)
            for first, data, offsets in blocks(texts):
                rows = len(offsets) - 1
                doc_ids = batch.column("doc_id").slice(first, rows)
                draws, points = _draws(doc_ids.to_pylist(), seed), CodePoints(data)
                counts = points.count(offsets)
                sizes, start = np.diff(counts), counts[:-1]
                cuts = np.sort(draws[:, :2] % (sizes + 1)[:, None], axis=1)
                low, high = points.end(start + cuts[:, 0]), points.end(start + cuts[:, 1])
                plain = (sizes == 0) | marked[first:first + rows] | (draws[:, 2] % 100 >= reordered)
                forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
                whole, outputs = data.tobytes(), []
                for form, a, b, c, d in zip(forms.tolist(), offsets.tolist(), low.tolist(), high.tolist(), offsets[1:].tolist()):
                    if form == "plain":
                        outputs.append(whole[a:d])
                    elif form == "psm":
                        outputs.append(b"".join((marks[0], whole[a:b], marks[1], whole[c:d], marks[2], whole[b:c])))
                    else:
                        outputs.append(b"".join((marks[1], whole[c:d], marks[0], whole[a:b], marks[2], whole[b:c])))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(sizes), pa.array(forms), pa.array(cuts[:, 0], mask=plain),
                     pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())], _NAMES)
    return run


def fill_in_middle(docs: DataFrame, seed: str = SEED, reordered: int = REORDERED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Every document with its ``output`` and the ``form`` that this has.

    ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle, each part
    behind its mark.  ``plain`` is the text as it was: about a tenth of all, the
    empty ones, and those that contain a mark.  ``n`` counts code points, and
    ``prefix_chars`` and ``middle_chars`` say where the cuts fell (null if plain).

    The draws depend on ``seed`` and ``doc_id`` only.  Every row counts as a document,
    also with a null or repeated ``doc_id``; a null text is empty; an empty table
    gives an empty one.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return document_texts(docs).mapInArrow(_rewrite(seed, reordered, suffix_first), EXAMPLES)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    def part(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
            .otherwise(output))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's rewritten text and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))

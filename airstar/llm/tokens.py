"""Token ids of whole text columns, with each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
WORDS_KEPT = 1 << 20     # distinct words remembered by one Python worker
SLICE_BYTES = 8 << 20    # text encoded at once


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The definition of a tokenizer, from a folder that defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes string columns with a tokenizer of the ``tokenizers`` library.

    If the tokenizer drops white space, a text's ids are those of its words in a
    row; words repeat so often that looking them up is several times faster than
    encoding the text.  Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        probe = ["it's", "Über-fein,", "x1", "y", "(so)"]
        alone = [i for ids in self._ids(probe) for i in ids]
        self.by_word = self._ids(["  " + " \n".join(probe)])[0] == alone
        known = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(known.values()) + 1, bool)
        self.ends_word[[i for word, i in known.items() if word.endswith("</w>")]] = True
        self.marks = {ord(c): ids[0] for c in ".,;:!?" if len(ids := self._ids([c])[0]) == 1}
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones many to a call, as each ends in an id that closes a word."""
        plain = [x for x in words if x.isalpha()]
        found: dict[str, list[int] | np.ndarray] = {}
        for k in range(0, len(plain), 512):
            part = plain[k:k + 512]
            ids = np.array(self._ids([" ".join(part)])[0], np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                found.update(zip(part, np.split(ids, ends[:-1])))
        rest = [x for x in words if x not in found]
        found.update(zip(rest, self._ids(rest)))
        self.rows.update(zip(found, range(len(self.rows), len(self.rows) + len(found))))
        sizes = np.fromiter(map(len, found.values()), np.int64, len(found))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
        self.ids = np.concatenate([self.ids, *(np.asarray(x, np.uint32) for x in found.values())])

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.rows) > WORDS_KEPT:
            self._forget()
        new = [x for x in words if x not in self.rows]
        if new:
            self._learn(new)
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's offset into them."""
        if not self.by_word:
            ids = self._ids(texts.to_pylist())
            return (np.array([i for x in ids for i in x], np.uint32),
                    np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int64))
        pieces = pc.ascii_split_whitespace(texts)
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary
        special = pc.match_substring(distinct, "<|")
        distinct = pc.if_else(special, distinct, pc.ascii_lower(distinct))
        # A mark after a letter or digit is a token of its own, so it is set apart from the word.
        marked = pc.match_substring_regex(distinct, r"[\pL\pN][.,;:!?]$")
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(distinct, 0, -1), distinct).dictionary_encode()
        rows = self._rows(stems.dictionary.to_pylist())[stems.indices.to_numpy()]
        marks = np.zeros(len(distinct), np.int64)
        at = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        last = pc.utf8_slice_codeunits(distinct.take(pa.array(at)), -1).to_pylist()
        marks[at] = [self.marks[ord(x)] + 1 for x in last]
        words = coded.indices.to_numpy()
        rows, marks = rows[words], marks[words]
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        ends = np.cumsum(sizes + (marks > 0))
        begins = ends - sizes - (marks > 0)
        ids = np.empty(ends[-1] if len(ends) else 0, np.uint32)
        is_mark = np.zeros(len(ids), bool)
        is_mark[ends[marks > 0] - 1] = True
        ids[is_mark] = marks[marks > 0] - 1
        ids[~is_mark] = self.ids[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]
        offsets = pieces.offsets.to_numpy().astype(np.int64)
        return ids, np.append(begins, len(ids))[offsets - offsets[0]]


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The encoder of this process for a definition; its words outlive a task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def encoded(definition: str, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and ids of each text, closed by ``end_id``."""
    own, first = encoder(definition), 0
    sizes = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    while first < len(texts):
        last = max(int(np.searchsorted(sizes, sizes[first] + SLICE_BYTES, "right")) - 1, first + 1)
        ids, offsets = own.encode(texts.slice(first, last - first))
        for k in range(last - first):
            yield first + k, np.append(ids[offsets[k]:offsets[k + 1]], np.uint32(end_id))
        first = last

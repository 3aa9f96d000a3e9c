import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airstar.llm.packing import best_fit, pack_documents
from airstar.llm.token_files import TokenFile, read_token_files, write_token_files
from airstar.llm.tokens import TextEncoder, vocabulary
from airstar.session import work_dir

ODD = ["", " ", "The end.", "It's THE end... isn't it?! x1.2, 33.", "Éaux éte, ß ſ.", "a\x1cb\x85c d.", "!!! ,. .",
       "<|endoftext|>. <|ENDOFTEXT|>", "tab\tline\r\nend\x0b\x0c.", "日本語。text", "word" * 400, "'s 't. a's,", "İstanbul, ΑΣ."]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["lorem", "Ipsum,", "dolor.", "sit", "amet;", "été", "12", "(x)", "\n"]
    return ODD + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 300))) for _ in range(60)]


def expected_ids(texts, end):
    own = Tokenizer.from_str(vocabulary())
    return {i: own.encode(x or "", add_special_tokens=False).ids + [end] for i, x in enumerate(texts)}


def test_words_give_the_ids_of_whole_texts(texts):
    encoder = TextEncoder(vocabulary())
    assert encoder.by_word
    for _ in range(2):  # the second time from memory
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() + [9] for a, b in zip(offsets, offsets[1:])] == list(expected_ids(texts, 9).values())


def test_tokenizer_that_keeps_spaces(texts):
    definition = vocabulary(name="byte_bpe_50k.json")
    encoder, own = TextEncoder(definition), Tokenizer.from_str(definition)
    ids, offsets = encoder.encode(pa.array(texts))
    assert not encoder.by_word
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [own.encode(x).ids for x in texts]


def test_sequences_hold_every_piece_without_gaps(documents, texts):
    texts = [*texts, None]
    rows = pack_documents(documents(texts), vocabulary(), end_id=1, size=64, group=50).collect()
    wanted = expected_ids(texts, 1)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.array(wanted[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.start, r.ids_crc32) == (64 * r.piece, zlib.crc32(ids.tobytes()))
        assert r.length == 64 or r.start + r.length == len(wanted[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, wanted.values()))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(documents([]), vocabulary()).count() == 0


def test_best_fit_is_nearly_full():
    lengths = np.random.default_rng(2).integers(1, 900, 5000)
    sequence, offset = best_fit(lengths, 1000)
    assert len(set(sequence)) <= 1.01 * lengths.sum() / 1000 + 1
    assert best_fit(np.zeros(0, np.int64), 10)[0].size == 0


def test_token_files_round_trip(spark, documents, texts):
    texts = [*texts, None]
    folder = work_dir(spark, "test-token-files")
    files = write_token_files(documents([*enumerate(texts), (None, "left out")]), folder, vocabulary(), end_id=2, per_file=20)
    start = 0
    wanted = expected_ids(texts, 2)
    rows = {r.doc_id: r for r in read_token_files(files, folder).collect()}
    assert len(rows) == len(texts) and files.count() > 2
    for doc, ids in wanted.items():
        r = rows[doc]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    last = TokenFile(folder, files.orderBy("file").collect()[-1]["name"])
    assert last.ids(len(texts) - 2).tolist() == wanted[len(texts) - 2]
    with pytest.raises(KeyError):
        last.ids(-5)


def test_no_documents_give_no_files(spark, documents):
    folder = work_dir(spark, "test-token-files")
    assert read_token_files(write_token_files(documents([]), folder, vocabulary()), folder).count() == 0


def test_damaged_frames_are_noticed(spark, documents):
    folder = work_dir(spark, "test-token-files")
    name = write_token_files(documents(["some words here"]), folder, vocabulary()).first()["name"]
    file = TokenFile(folder, name)
    file.entries = file.entries.copy()
    file.entries[1, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        file.ids(0)

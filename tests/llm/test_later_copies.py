import hashlib
import random

import numpy as np
import pytest

from airstar.llm import repeats
from airstar.llm.later_copies import longest_previous_factors, remove_later_copies


def brute_force(texts, window):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - window + 1):
            if data[i:i + window] in seen:
                gone[i:i + window] = [True] * window
            seen.add(data[i:i + window])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def odd_texts():
    rng = random.Random(3)
    words = ["ab", "the", "é", "of", "lorem", "x" * 9, "\n"]
    passage = " ".join(rng.choice(words) for _ in range(60))
    plain = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 90))) for _ in range(25)]
    texts = plain + [plain[3], plain[3][:80] + "!" + plain[3][80:], "", None, "short", "ha " * 200, "ab" * 150]
    texts += [x[:40] + passage + x[40:] for x in plain[:12]] + [passage] * 6
    return dict(enumerate(texts))


@pytest.mark.parametrize("large_group", [repeats.LARGE_GROUP, 3])
def test_equals_brute_force(documents, large_group):
    texts = odd_texts()
    docs = documents(list(texts.items()))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_later_copies(docs, window=50, gram=12, large_group=large_group).collect()}
    assert got == brute_force(texts, 50)


def test_empty_table_and_rows_that_share_an_id(documents):
    assert remove_later_copies(documents([])).count() == 0
    rows = remove_later_copies(documents([(1, "a" * 30), (1, "a" * 30), (None, "b")])).collect()
    assert [(r.doc_id, r.n_removed) for r in rows] == [(1, 0)]


def test_previous_factors():
    text = b"abcabcabd$$$$$$$"
    suffixes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), 8)
    expected = [max([0] + [next((k for k in range(8) if text[i + k] != text[j + k]), 8) for j in range(i)])
                for i in range(len(suffixes))]
    assert longest_previous_factors(suffixes).tolist() == expected

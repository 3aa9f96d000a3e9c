import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from airstar.llm.repeated_passages import remove_repeated_passages, under_deep_nodes
from airstar.llm.repeats import LARGE_GROUP
from airstar.llm.texts import WORD


def brute_force(texts, window):
    words = {d: re.findall(WORD, t or "") for d, t in texts.items()}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for doc, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


@pytest.mark.parametrize("large_group", [LARGE_GROUP, 3])
def test_equals_brute_force(documents, large_group):
    rng = random.Random(5)
    vocabulary = ["a", "the", "été", "of", "lorem,", "x" * 9, " ", "no break"]
    line = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n))
    passage, plain = line(30), [line(rng.randrange(1, 70)) for _ in range(25)]
    texts = plain + [plain[3], "", None, "one", " \n ", "ha " * 90, "a b " * 40, passage + line(9), passage]
    texts += [line(7) + passage + line(5) for _ in range(12)]
    texts = dict(enumerate(texts))
    rows = remove_repeated_passages(documents(list(texts.items())), 14, 5, large_group).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in rows} == brute_force(texts, 14)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0


def test_deep_nodes():
    rows = np.array([[1, 2, 3], [1, 2, 4], [1, 2, 3], [5, 2, 3], [1, 2, 4], [0, 0, 0]], np.uint64)
    assert under_deep_nodes(rows).tolist() == [True, True, True, False, True, False]

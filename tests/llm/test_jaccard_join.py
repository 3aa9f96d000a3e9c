import random
import re

import pytest

from airstar.llm.components import connected_components
from airstar.llm.jaccard_join import BLOCK_NGRAMS, link_near_duplicates
from airstar.llm.texts import WORD
from airstar.session import work_dir


def ngrams(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def least_reachable(nodes, links):
    least = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def brute_force(texts):
    sets = {i: ngrams(x) for i, x in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = least_reachable(sets, links)
    return {i: (len(x), least[i]) for i, x in sets.items()}


@pytest.mark.parametrize("block_ngrams", [BLOCK_NGRAMS, 100])
def test_equals_brute_force(spark, documents, block_ngrams):
    rng = random.Random(6)
    sentence = lambda n: [rng.choice(["the", "of", "Été", "a"]) + str(rng.randrange(60)) for _ in range(n)]
    passage, texts = sentence(40), []
    for _ in range(12):
        base = sentence(rng.randrange(6, 90))
        texts.append(base)
        for _ in range(rng.randrange(6)):  # chains of edits, so ends of a group may be far apart
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            texts.append(base)
    texts += [sentence(30) + passage for _ in range(10)] + [passage] * 3
    texts = [" ".join(x) for x in texts] + ["", None, " ", "two words", "TWO words", "one"]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    rows = link_near_duplicates(documents(list(texts.items())), work_dir(spark, "test-near"), block_ngrams=block_ngrams).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)


def test_empty_table(spark, documents):
    assert link_near_duplicates(documents([]), work_dir(spark, "test-near")).count() == 0


@pytest.mark.parametrize("links_per_task", [1 << 20, 20])
def test_components(spark, links_per_task):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(5, 5)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "x long, y long"), links_per_task).collect()}
    expected = least_reachable({x for link in links for x in link}, links)
    assert found == {k: v for k, v in expected.items() if k in found}
    assert {x for a, b in links if a != b for x in (a, b)} == set(found)

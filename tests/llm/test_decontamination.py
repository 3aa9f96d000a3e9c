import random

import pyarrow as pa
import pytest

from airstar.llm import decontamination
from airstar.llm.decontamination import EDITS, Benchmark, find_benchmark_items, least_edits, nearest_match


def edited(rng, text, share):
    out = []
    for c in text:
        r = rng.random()
        if r < share / 3:
            continue
        out.append(rng.choice("abcdefgh") if r < 2 * share / 3 else c)
        if r > 1 - share / 3:
            out.append(rng.choice("abcdefgh "))
    return "".join(out)


def sentence(rng, words):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def plain_nearest(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min((x, j) for j, x in enumerate(row))


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))).encode() for n in (12, 30))
        assert nearest_match(item, text) == plain_nearest(item, text)


def test_edit_distances_side_by_side():
    rng = random.Random(6)
    pairs = [["".join(rng.choice("abc") for _ in range(rng.randrange(low, n))).encode() for low, n in ((1, 200), (0, 300))]
             for _ in range(200)]
    assert least_edits(*map(list, zip(*pairs))).tolist() == [nearest_match(*x)[0] for x in pairs]


def found_in(texts, items):
    return {(row, item) for row, item, *_ in Benchmark(list(enumerate(items)), EDITS).search(pa.array(texts))}


@pytest.mark.parametrize("share", [0.05, 0.08, 0.1, 0.15, EDITS])
def test_recall_of_the_whole_search(share):
    rng = random.Random(2)
    items = [sentence(rng, 35) for _ in range(150)]
    texts = [f"{sentence(rng, 40)} {edited(rng, x, share)} {sentence(rng, 40)}" for x in items]
    near = {(i, i) for i, x in enumerate(items) if nearest_match(x.encode(), texts[i].encode())[0] <= EDITS * len(x)}
    found = found_in(texts, items)
    assert len(near) > 75 and len(found & near) >= 0.98 * len(near) and found <= near


def test_near_places_are_compared_once():
    """An item that repeats itself begins at many places close together."""
    item, rng = "tick tock " * 12, random.Random(4)
    texts = [sentence(rng, 30) + " " + "tick tock " * 20 + sentence(rng, 30), edited(rng, item, 0.1), sentence(rng, 90)]
    benchmark, compared = Benchmark([(0, item)], EDITS), []
    compare = benchmark.compare
    benchmark.compare = lambda pairs, best: (compared.extend(pairs), compare(pairs, best))
    found = {row: edits for row, _, _, _, edits in benchmark.search(pa.array(texts))}
    assert found == {row: nearest_match(item.encode(), texts[row].encode())[0] for row in (0, 1)}
    assert len(compared) <= 8


def test_long_items_do_not_slow_down_short_ones(monkeypatch):
    """Pairs that are compared side by side take as long as the largest of them."""
    rng, sizes = random.Random(5), []
    items, compare = [sentence(rng, n) for n in (12, 80)], least_edits
    monkeypatch.setattr(decontamination, "least_edits", lambda x, y: (sizes.append({len(i) + 63 >> 6 for i in x}), compare(x, y))[1])
    texts = [f"{sentence(rng, 5)} {edited(rng, items[row % 2], 0.05)}" for row in range(300)]
    best = {}
    Benchmark(list(enumerate(items)), EDITS).compare([(row % 2, row, 0, x.encode()) for row, x in enumerate(texts)], best)
    assert {k: v[0] for k, v in best.items()} == {(row, row % 2): nearest_match(items[row % 2].encode(), x.encode())[0] for row, x in enumerate(texts)}
    assert len(sizes) == 2 and all(len(x) == 1 for x in sizes)


@pytest.mark.parametrize("every", [1, 2, 3])
def test_evenly_spread_edits(every):
    rng = random.Random(9)
    items = [sentence(rng, 30) for _ in range(100)]
    texts = [" ".join("#" + w[1:] if i % every == 0 else w for i, w in enumerate(x.split())) for x in items]
    assert len(found_in(texts, items)) >= 98


def test_items_are_found_and_clean_documents_are_not(documents, spark):
    rng = random.Random(3)
    items = [sentence(rng, 30) for _ in range(20)] + ["Üben, übt. Éaux"]
    texts = [sentence(rng, 80) for _ in range(40)]
    planted = {(i, i): sentence(rng, 20) + "\n" + (x.upper() if i % 2 else edited(rng, x, 0.06)) + " " + sentence(rng, 20)
               for i, x in enumerate(items)}
    texts = [planted[i, i] for i in range(21)] + texts + ["", None, "word", items[0][:60]]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, " ")], "item_id long, text string")
    for block_bytes in (1 << 20, 500):
        rows = find_benchmark_items(documents(texts), benchmark, block_bytes=block_bytes).collect()
        found = {(r.doc_id, r.item_id) for r in rows}
        assert found <= set(planted) and len(found) >= 20
    assert find_benchmark_items(documents([]), benchmark).count() == 0
    assert find_benchmark_items(documents(texts), benchmark.limit(0)).count() == 0

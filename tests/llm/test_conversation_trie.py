import hashlib
import random
from collections import defaultdict

import pytest

from airstar.llm.conversation_trie import NO_ENDS, conversation_trie
from airstar.session import work_dir


def brute_force(conversations):
    """Every node of the trie of {conv_id: [(role, text), ...]}, by walking all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        size = len((node[-1][1] if node else "").encode())
        totals[node] = (sum(totals[x][0] for x in below[node]) or 1, sum(totals[x][1] for x in below[node]) + (len(members[node]) - 1) * size)
    return sorted((members[x][0], len(x), members[x[:-1]][0] if x else -1, len(members[x]), len(below[x]), *totals[x],
                   hashlib.sha256(",".join(map(str, ends[x])).encode()).hexdigest()) for x in members)


def found(spark, rows, schema="conv_id long, turn int, role string, text string", extra=None):
    turns = spark.createDataFrame(rows, schema).repartition(3)
    more = extra and spark.createDataFrame([(x,) for x in extra], "conv_id long")
    result = conversation_trie(turns, work_dir(spark, "trie"), more)
    return sorted(tuple(-1 if x is None else x for x in r) for r in result.collect())


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "é", "long text"]))
    conversations = {0: [turn() for _ in range(8)]}
    for conv_id in range(1, 150):
        start = conversations[rng.randrange(conv_id)]
        conversations[conv_id] = start[:rng.randrange(len(start) + 1)] + [turn() for _ in range(rng.randrange(1, 9))] * (rng.random() < 0.7) or [turn()]
    conversations |= {10_000 + k: conversations[5] for k in range(40)}  # many equal ones
    rows = [(c, 3 * k - 5, *x) for c, turns in conversations.items() for k, x in enumerate(turns)]
    empty = {777: [], -3: []}
    assert found(spark, rows, extra=[777, -3, 5, 777]) == brute_force(conversations | empty)


def test_long_chain_with_side_branches(spark):
    """Longer than the parts in which conversations are numbered and hashed."""
    line = [("user", f"turn {k}") for k in range(2500)]
    conversations = {1: line, 2: line[:1500] + [("user", "other")] * 3, 3: line[:1024], 4: line[:1025] + [("user", "x")]}
    rows = [(c, k, *x) for c, turns in conversations.items() for k, x in enumerate(turns)]
    assert found(spark, rows) == brute_force(conversations)


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, None, None, 1, "x"), (1, 0, "user", "b", 2, None), (1, 0, "user", "b", 2, None), (2, 7, "", "", 3, "y"),
            (None, 0, "user", "b", 4, "z"), (3, None, "", None, 5, "z"), (3, None, "user", "b", 5, "z")]
    got = found(spark, rows, "conv_id int, turn long, role string, text string, a int, depth string")
    three = [x for x in ([("", ""), ("user", "b")], [("user", "b"), ("", "")])]
    assert got in [brute_force({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: x}) for x in three]


def test_empty_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [], extra=[4, 9]) == [(4, 0, -1, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]
    assert NO_ENDS == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

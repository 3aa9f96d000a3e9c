import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from airstar.llm.source_mix import mix_sources, mixed_documents, permuted, source_lines, source_slots, source_targets
from airstar.session import work_dir


def leveled(sizes, weights, share, most):
    """Targets by repeated resharing: whatever lies above a cap goes to the others by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_ and sum(weights[i] for i in open_) > 0:
        unit = left / sum(weights[i] for i in open_)
        above = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in above or open_:
            targets[i] = most * sizes[i] if above else weights[i] * unit
        left -= sum(targets[i] for i in above)
        open_ = open_ - above if above else set()
    return targets


@pytest.mark.parametrize("case", range(6))
def test_targets_equal_repeated_resharing(spark, case):
    rng = random.Random(case)
    n = rng.randrange(1, 12)
    sizes = [rng.choice([0, 1, 10, 500, 9000]) for _ in range(n)]
    weights = [rng.choice([0.0, 1.0, 2.0, 3.0]) for _ in range(n)]
    rows = [(None if i == 3 else f"s{i}", sizes[i], weights[i]) for i in range(n)]
    found = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
    wanted = dict(zip([r[0] for r in rows], leveled(sizes, weights, 1.5, 2)))
    assert {r.source: r.target for r in found} == pytest.approx(wanted)


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_every_number_keeps_a_place_of_its_own(spark, size):
    at = permuted(F.col("id"), F.lit(size).cast("long"), 5, F.lit("a"))
    found = [r[0] for r in spark.range(size).select(at).collect()]
    assert sorted(found) == list(range(size))
    assert size < 64 or sum(a == b for a, b in enumerate(found)) < 12


def mixed(spark, docs, weights, **options):
    lines = source_lines(docs, work_dir(spark, "mix"))
    sizes = lines.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.withColumn("weight", F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(k)), F.lit(v)) for k, v in weights.items()])))
    return lines, targets, mix_sources(lines, targets, **options)


def test_slots_take_each_sources_target_and_no_word_too_often(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(0, 200)), rng.choice(["a", "b", None])) for i in range(60)]
    rows += [(100, "long " * 5000, "a"), (101, None, "a"), (102, " \t\n", "b"), (None, "no id", "b"), (7, "same id", "b"), (7, "same id", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash")).repartition(3)
    lines, targets, mix = mixed(spark, docs, {"a": 1.0, "b": 3.0, None: 2.0}, block=16, shard_blocks=20)
    pieces, goal = mix.collect(), {r.source: r.target for r in targets.collect()}
    taken, uses = Counter(), Counter()
    for r in pieces:
        taken[r.source] += r.length
        uses.update((r.source, r.position + k) for k in range(r.start, r.start + r.length))
    assert dict(taken) == {k: round(v) for k, v in goal.items()}
    held = {(r.source, r.position): r for r in lines.where("size > 0").collect()}
    assert all(0 <= r.start and r.start + r.length <= held[r.source, r.position].size for r in pieces)
    for source, target in goal.items():  # all words come once before one comes again
        size = sum(r.size for r in held.values() if r.source == source)
        counts = Counter(uses[source, k] for k in range(size))
        assert set(counts) <= {int(target // size), -int(-target // size)}
    assert max(Counter((r.shard, r.place) for r in pieces).values()) > 1
    again = mixed(spark, docs.repartition(2), {"a": 1.0, "b": 3.0, None: 2.0}, block=16, shard_blocks=20)[2].collect()
    assert sorted(map(repr, again)) == sorted(map(repr, pieces))


def test_counts_of_a_shard_follow_the_weights(spark):
    targets = spark.createDataFrame([("a", 100_000, 60_000.0), ("b", 100_000, 20_000.0)], "source string, source_size long, target double")
    counts = source_slots(targets, block=10, shard_blocks=1000).groupBy("shard").pivot("source", ["a", "b"]).count().collect()
    assert sum(r.a for r in counts) == 6000 and sum(r.b for r in counts) == 2000 and len(counts) == 8
    assert all(650 < r.a < 850 and 180 < r.b < 320 for r in counts)
    assert len({r.a for r in counts}) > 1


def test_empty_table(spark):
    _, _, mix = mixed(spark, spark.createDataFrame([], "doc_id long, text string, source string"), {"a": 1.0})
    assert mix.count() == 0


def test_job_covers_all_documents(spark, sf0001):
    rows = mixed_documents(spark, sf0001).collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    size = {r.doc_id: len([w for w in (r.text or "").replace("\t", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ")
                           .replace("\r", " ").split(" ") if w]) for r in docs}
    names = sorted({r.source for r in docs}, key=lambda x: (x is None, x))
    sums = [sum(size[r.doc_id] for r in docs if r.source == x) for x in names]
    goal = dict(zip(names, leveled(sums, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5, 2)))
    source = {r.doc_id: r.source for r in docs}
    taken = Counter()
    assert {r.doc_id: r["size"] for r in rows} == size and len(rows) == len(docs)
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert r.target == pytest.approx(goal[source[r.doc_id]]) and r.taken <= 2 * r["size"]
    assert {x: taken[x] for x in names} == {x: round(goal[x]) for x in names}

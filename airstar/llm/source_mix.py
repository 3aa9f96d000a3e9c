"""Mixing the sources of a corpus to target weights, block by block.

The words of each source form one line, cut into blocks of fixed length.  A source
gets as many slots in the mix as its target asks for.  Every slot picks its output
shard at random, so the counts of a source over the shards are one multinomial
draw, while their sum stays exactly at the target.  A pseudorandom permutation of
the source's block numbers says which block fills which slot, and a join by block
number finds the documents.

Everything here is built-in column functions; rows carry sizes, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm.texts import WORD
from airstar.session import work_dir
from airstar.sources.tables import read_table

BLOCK = 1024           # words
SHARD_BLOCKS = 4096    # about how many blocks an output shard gets
SHARE = 1.5            # words in the mix, as a multiple of all words there are
MOST_REPEATS = 2       # times that a word may be used
WEIGHTS = (3, 1, 2)    # of the sources in order, over and over
ROUNDS = 48            # of the permutation; each one leaves about half as much of the old order
SEED = 20

GROUP = 1 << 13        # documents whose places are counted together
RUN = 1 << 14          # slots made from one row


def permuted(number: Column, size: Column, *seed: Column | int) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 sends ``number``.

    Each round pairs the numbers up by a secret sum and swaps a pair or not, by the
    hash of its larger member.  So it is a permutation for any size.
    """
    seeds = [F.lit(x) if isinstance(x, int) else x for x in seed]

    def swap_or_not(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*seeds, turn), size) - at, size)
        swap = F.xxhash64(*seeds, turn, F.greatest(at, other)).bitwiseAND(1) == 1
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swap_or_not)


def source_lines(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and the word of its source at which each document starts.

    Documents follow one another by hash.  They are numbered in groups of about
    ``GROUP``, and the groups' sums are then added up, so no source meets in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                 F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64("doc_id", text).alias("key"))
     .write.parquet(f"{folder}/sizes"))
    sized = docs.sparkSession.read.parquet(f"{folder}/sizes")
    groups = -(-sized.count() // GROUP) or 1
    sized = sized.withColumn("part", F.pmod("key", F.lit(groups)))
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
    sums = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = sums.select(F.col("source").alias("of"), F.col("part").alias("group"),
                          (F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")).alias("before"))
    placed = sized.withColumn("within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    (placed.join(earlier, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("group")))
     .select("doc_id", "source", "size", (F.col("before") + F.col("within")).alias("position"))
     .write.parquet(f"{folder}/lines"))
    return docs.sparkSession.read.parquet(f"{folder}/lines")


def source_targets(sources: DataFrame, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with each one's ``target`` in words.

    Targets are in proportion to the weights and sum to ``share`` times all sizes, but
    none exceeds ``most`` times its source's size; what is cut off there goes to the
    others by weight.  A null or negative weight counts as 0.  The windows hold one row
    for each source.
    """
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0)).cast("double"), F.lit(0.0))
    cap = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), F.col("source").asc_nulls_last())
    full = F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, 0)) - cap
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    # With the first sources at their cap, the others get this much for a unit of weight.  The right
    # number of first sources is the one that gives most.
    levels = sources.withColumn("level", F.try_divide(budget - full, rest))
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.withColumn("target", F.least(cap, weight * level)).drop("level")


def source_slots(targets: DataFrame, seed: int = SEED, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """One row for each slot of the mix: ``shard``, ``place``, ``source``, ``block`` and its ``length``.

    ``place`` orders the slots of a shard.  A source that is used more than once runs
    through all its blocks before any comes again.  Its last slot takes only the words
    still missing, from the front of a block.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    blocks = -(-(targets.agg(F.sum(wanted)).first()[0] or 0) // block)
    shards = F.lit(-(-blocks // shard_blocks) or 1)
    runs = (targets.where(wanted > 0)
            .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(cast(round(target) as long) - 1) div source_size"))))
            .select("source", "turn", F.expr(f"source_size div {block}").alias("whole"),
                    F.least(wanted - F.col("turn") * size, size).alias("words"))
            .withColumn("slots", F.ceil(F.col("words") / block))
            .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(RUN).cast("long"))))
            .repartition(blocks // RUN + 1, "source", "turn", "first"))
    slots = runs.withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + RUN, F.col("slots")) - 1)))
    key = [F.lit(seed), F.col("source"), F.col("turn")]
    # A block that is short because the source ends there stays behind all others.
    number = F.when(F.col("slot") < F.col("whole"), permuted(F.col("slot"), F.col("whole"), *key)).otherwise(F.col("slot"))
    return slots.select(F.pmod(F.xxhash64(*key, "slot"), shards).alias("shard"),
                        F.xxhash64("slot", *key).alias("place"), "source", number.alias("block"),
                        F.least(F.col("words") - F.col("slot") * block, F.lit(block)).alias("length"))


def mix_sources(lines: DataFrame, targets: DataFrame, seed: int = SEED, block: int = BLOCK,
                shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The documents in each slot of the mix: words ``start`` to ``start + length`` of ``doc_id``.

    ``lines`` comes from ``source_lines`` and ``targets`` from ``source_targets``.  Sorted by
    ``shard``, ``place`` and ``position`` (of the document in its source), the rows are the mix.
    ``length`` sums to each source's target, rounded to words.  The same input gives the same mix.

    Every row counts as a document, also with a null or repeated ``doc_id``; a null
    ``source`` is a source of its own.  Documents without words are in no slot, and an
    empty table gives an empty mix.
    """
    slots = source_slots(targets, seed, block, shard_blocks).select(
        "shard", "place", F.col("source").alias("of"), F.col("block").alias("number"), F.col("length").alias("words"))
    end = F.col("position") + F.col("size")
    parts = (lines.where("size > 0")
             .withColumn("block", F.explode(F.sequence(F.expr(f"position div {block}"), F.expr(f"(position + size - 1) div {block}")))))
    low = F.greatest(F.col("position"), F.col("block") * block)
    high = F.least(end, F.col("block") * block + F.col("words"))
    # Spark takes the slots for as few as the rows they are made from, and would broadcast them.
    return (parts.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
            .where(high > low)
            .select("shard", "place", "source", "position", "doc_id", (low - F.col("position")).alias("start"),
                    (high - low).alias("length")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    lines = source_lines(read_table(spark, data_dir, "documents"), work_dir(spark, "source-mix"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(x) for x in WEIGHTS])
    sources = (lines.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(weights, number % len(WEIGHTS))))
    targets = source_targets(sources)
    used = (mix_sources(lines, targets).groupBy(F.col("source").alias("of"), F.col("position").alias("at"))
            .agg(F.sum("length").alias("taken")))
    totals = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (lines.join(used, F.col("source").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")) & (F.col("size") > 0), "left")
            .join(totals, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))

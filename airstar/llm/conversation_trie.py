"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

A node is a sequence of turns with which at least one conversation starts, known by
a 128-bit hash of that sequence.  Totals over whole subtrees come from tree
contraction: each round removes all leaves, adding their totals to their parents,
and takes about half the nodes out of every unbranched chain.  So the number of
rounds depends on the logarithm of the longest conversation, not on its length.
The removed nodes then get their totals in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 1024           # turns of one conversation that are numbered together
IDS_BITS = 12         # conversation ids that differ only in these bits are written down together
MOST_BRANCHED = 4096  # nodes whose names may be broadcast
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_earlier_parts(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with each of ``values`` over all earlier ``part``s of the conversation (0 in the first).

    Counts are added up, others are combined bit by bit.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("part").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    combine = {k: (F.sum if k == "count" else F.bit_xor)(k).over(before).alias(f"earlier_{k}") for k in values}
    sums = (rows.groupBy("conv_id", "part").agg(*[v.alias(k) for k, v in values.items()])
            .select(F.col("conv_id").alias("of"), F.col("part").alias("at"), F.row_number().over(order).alias("number"), *combine.values())
            .where("number > 1").drop("number"))
    joined = rows.join(sums, (F.col("conv_id") == F.col("of")) & F.col("part").eqNullSafe(F.col("at")), "left")
    return joined.drop("of", "at").fillna(0, [f"earlier_{k}" for k in values])


def conversation_prefixes(turns: DataFrame, folder: str) -> DataFrame:
    """Each turn as the end of a prefix of its conversation.

    ``depth`` counts the turns up to it, ``a`` and ``b`` are the prefix's hash, ``up_a`` and
    ``up_b`` that of the prefix before it, and ``bytes`` is the length of the turn's text.
    Long conversations are numbered and hashed part by part.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    rows = _stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.floor(F.col("turn") / PART).alias("part")), f"{folder}/turns")
    number = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2"))
    rows = (_with_earlier_parts(rows.withColumn("number", number), count=F.count("*"))
            .withColumn("depth", (F.col("number") + F.col("earlier_count")).cast("long")))
    rows = _stored(rows.select("conv_id", "depth", "bytes", F.xxhash64("depth", "h1", "h2").alias("own_a"),
                               F.xxhash64("h2", "depth", "h1").alias("own_b"), F.expr(f"depth div {PART}").alias("part")),
                   f"{folder}/steps")
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = _with_earlier_parts(rows.withColumns({x: F.bit_xor(f"own_{x}").over(so_far) for x in "ab"}),
                               a=F.bit_xor("own_a"), b=F.bit_xor("own_b"))
    rows = rows.withColumns({x: F.col(x).bitwiseXOR(F.col(f"earlier_{x}")) for x in "ab"})
    return rows.select("conv_id", "depth", "bytes", "a", "b",
                       *[F.col(x).bitwiseXOR(F.col(f"own_{x}")).alias(f"up_{x}") for x in "ab"])


def subtree_totals(nodes: DataFrame, folder: str) -> DataFrame:
    """``a``, ``b`` and the sums of ``leaves`` and ``saved`` over each node's subtree.

    ``nodes`` holds a tree: the root has ``depth`` 0, ``up_a`` and ``up_b`` name a node's
    parent, and ``children`` counts its children.
    """
    # What a node adds to its parent besides its own subtree: the nodes taken out between the two.
    live = _stored(nodes.select("a", "b", "up_a", "up_b", "depth", "children", "leaves", "saved",
                                F.lit(0).cast("long").alias("more_leaves"), F.lit(0).cast("long").alias("more_saved")), f"{folder}/live-0")
    leaf, inner = F.col("children") == 0, F.col("children") > 0
    bits = max(1, (live.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, taken_out, turn = [], [], 0
    while True:
        finished.append(live.where(leaf).select("a", "b", "leaves", "saved"))
        if live.where(inner).isEmpty():
            break
        # Rake: leaves go, their parents keep the sums.  If one child is left, the least values are its own.
        below = (live.groupBy(F.col("up_a").alias("of_a"), F.col("up_b").alias("of_b")).agg(
            F.count_if(leaf).alias("gone"),
            *[F.sum(F.when(leaf, F.col(x) + F.col(f"more_{x}"))).alias(f"gone_{x}") for x in ("leaves", "saved")],
            *[F.min(F.when(inner, F.col(x))).alias(f"child_{x}") for x in ("a", "b", "depth", "more_leaves", "more_saved")]))
        raked = (live.where(inner).join(below, (F.col("a") == F.col("of_a")) & (F.col("b") == F.col("of_b")))
                 .withColumns({x: F.col(x) + F.coalesce(f"gone_{x}", F.lit(0)) for x in ("leaves", "saved")})
                 .withColumn("children", F.col("children") - F.col("gone")))
        # Compress: of an unbranched chain go the nodes whose depth has this round's bit, if the next one lacks it.
        bit, wanted = turn % bits, 1 - turn // bits % 2
        has = lambda x: F.shiftright(x, bit).bitwiseAND(1) == wanted
        single = (F.col("children") == 1) & (F.col("depth") > 0)
        raked = _stored(raked.withColumn("out", single & has("depth") & ~has("child_depth")).drop("of_a", "of_b", "gone", "gone_leaves", "gone_saved"),
                        f"{folder}/raked-{turn}")
        out = raked.where("out")
        taken_out.append(out.select("a", "b", "child_a", "child_b", *[(F.col(x) + F.col(f"child_more_{x}")).alias(x) for x in ("leaves", "saved")]))
        above = out.select(F.col("child_a").alias("of_a"), F.col("child_b").alias("of_b"), F.col("up_a").alias("new_a"), F.col("up_b").alias("new_b"),
                           *[(F.col(x) + F.col(f"more_{x}")).alias(f"new_{x}") for x in ("leaves", "saved")])
        turn += 1
        live = _stored(raked.where("not out").join(above, (F.col("a") == F.col("of_a")) & (F.col("b") == F.col("of_b")), "left").select(
            "a", "b", *[F.coalesce(f"new_{x}", f"up_{x}").alias(f"up_{x}") for x in "ab"], "depth", "children", "leaves", "saved",
            *[(F.col(f"more_{x}") + F.coalesce(f"new_{x}", F.lit(0))).alias(f"more_{x}") for x in ("leaves", "saved")]), f"{folder}/live-{turn}")
    known = finished.pop()
    for number in reversed(range(turn)):
        child = known.select(F.col("a").alias("of_a"), F.col("b").alias("of_b"), F.col("leaves").alias("of_leaves"), F.col("saved").alias("of_saved"))
        found = taken_out[number].join(child, (F.col("child_a") == F.col("of_a")) & (F.col("child_b") == F.col("of_b")))
        found = _stored(found.select("a", "b", *[(F.col(x) + F.col(f"of_{x}")).alias(x) for x in ("leaves", "saved")]), f"{folder}/found-{number}")
        known = known.unionByName(found).unionByName(finished[number])
    return known


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas; a node's rows follow one another."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        rows: list[dict] = []
        for a, b, ids in zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids"))):
            if last == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if last:
                rows.append({"a": last[0], "b": last[1], "ends_sha256": digest.hexdigest()})
            last, digest = (a, b), hashlib.sha256(ids.encode())
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
    if last:
        yield pa.RecordBatch.from_pylist([{"a": last[0], "b": last[1], "ends_sha256": digest.hexdigest()}])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node ``a``, ``b`` with conversations that end there: the digest of their ids in ascending order.

    Ids are first written down in pieces of at most ``2 ** IDS_BITS``; one task then reads a
    node's pieces one after the other, so many equal conversations need no memory.
    """
    pieces = (ends.groupBy("a", "b", F.shiftright("conv_id", IDS_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the name of each node's parent.

    The most branched nodes, at most ``MOST_BRANCHED``, are broadcast; the others have few
    enough children to meet them in one task.
    """
    names = nodes.select(F.col("a").alias("of_a"), F.col("b").alias("of_b"), F.col("conv_id").alias("name"), "children")
    least = nodes.count() // MOST_BRANCHED + 1
    many = names.where(F.col("children") >= least).drop("children")
    few = names.where(F.col("children") < least).drop("children").withColumnRenamed("name", "other_name")
    found = nodes.join(F.broadcast(many), (F.col("up_a") == F.col("of_a")) & (F.col("up_b") == F.col("of_b")), "left").drop("of_a", "of_b")
    # A node whose parent is known looks itself up, which spreads these rows.
    for x in "ab":
        found = found.withColumn(f"ask_{x}", F.when(F.col("name").isNull() & (F.col("depth") > 0), F.col(f"up_{x}")).otherwise(F.col(x)))
    found = found.join(few, (F.col("ask_a") == F.col("of_a")) & (F.col("ask_b") == F.col("of_b")), "left")
    return found.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("name", "other_name"))).drop(
        "of_a", "of_b", "ask_a", "ask_b", "name", "other_name")


def conversation_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the prefix trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A node is named by the smallest
    ``conv_id`` that starts with it and its ``depth`` in turns; the root has depth 0.
    ``n_convs`` conversations start with it and ``n_children`` nodes follow it.
    ``n_leaves`` counts the nodes without children in its subtree, and ``saved_tokens`` the bytes
    of text there that need not be processed again, as only the first conversation of a
    node pays for its last turn.  ``ends_sha256`` is the digest of the ids of the conversations that
    end there.

    Turns are ordered by ``turn``, null first; those with the same number keep an order that
    depends on their content only.  A null role or text counts as empty, and turns without a
    ``conv_id`` are left out.  ``conversations`` may name further ones by ``conv_id``, which
    then have no turns.  Without any conversation there is no root.  Other columns are ignored.
    Working tables are written below ``folder``, which must not exist yet.
    """
    steps = _stored(conversation_prefixes(turns, folder), f"{folder}/prefixes")
    last = steps.groupBy("conv_id").agg(*[F.max_by(x, "depth").alias(x) for x in "ab"])
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        last = known.distinct().join(last, "conv_id", "full")
    ends = _stored(last.fillna(0, ["a", "b"]), f"{folder}/ends")
    zero = F.lit(0).cast("long")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(zero.alias("a"), zero.alias("b"), F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"),
                    zero.alias("depth"), "conv_id", "n_convs", zero.alias("bytes")))
    found = _stored(steps.groupBy("a", "b").agg(F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("depth").alias("depth"),
                                                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
                    .unionByName(root), f"{folder}/found")
    below = found.groupBy(F.col("up_a").alias("of_a"), F.col("up_b").alias("of_b")).agg(F.count("*").alias("children"))
    nodes = _stored(found.join(below, (F.col("a") == F.col("of_a")) & (F.col("b") == F.col("of_b")), "left").drop("of_a", "of_b")
                    .fillna(0, ["children"])
                    .withColumn("leaves", (F.col("children") == 0).cast("long"))
                    .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), f"{folder}/nodes")
    totals = subtree_totals(nodes, folder).withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"})
    return (_with_parents(nodes).join(totals, ["a", "b"]).join(_end_digests(ends), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))

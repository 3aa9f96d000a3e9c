"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.session import checkpoint_root


LINKS_PER_TASK = 1 << 20


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, replaced by a link from each node to the least one it hangs together with there."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    for batch in batches:
        for a, b in zip(*(x.to_pylist() for x in batch.columns)):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    found = [(node, top(node)) for node in list(above)]
    found = [x for x in found if x[0] != x[1]]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["node", "to"])


def connected_components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """``node`` and the smallest ``component`` reachable from it, for every node with a link.

    ``links`` has two columns of integers.  Tasks of about ``links_per_task`` links
    reduce theirs to stars first, which settles a graph that fits one task.  Then each round points the neighbours of a
    node to the least of them, first the larger neighbours and then the smaller
    ones, until all point to the centre of a star; that takes few rounds even for
    long chains, and no node's links are gathered in one place.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    tasks = links.count() // links_per_task + 1
    links = links.coalesce(tasks).mapInArrow(_stars, "node long, to long").checkpoint()
    state = None
    while tasks > 1:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node")
        links = (small.select("node", F.col("least").alias("to"))
                 .unionByName(small.where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to")))
                 .distinct().checkpoint())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return links.select("node", F.col("to").alias("component")).unionByName(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())

"""Crawling the archive's index pages from its root address alone.

The crawl keeps a frontier of addresses that were linked but not visited.  Each round
fetches the whole frontier on the executors and follows the links found there, so there
are as many rounds as levels of folders.  Visits, pages and frontiers are stored as
they come; a lost executor repeats a part of one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.html import FOLDER_LINK_PATTERN, YEAR_LINK_PATTERN, hrefs
from airstar.functions.paths import ARCHIVE_ROOT

DOCUMENT_BREAK = "\x1e"  # between the documents of a page that is served in several


def _followed(links: DataFrame) -> DataFrame:
    """Addresses that a page's links lead to: years and days from the root, days from a year."""
    href, kind = F.col("href"), F.col("kind")
    day = F.when(kind.isin("root", "year") & href.rlike(FOLDER_LINK_PATTERN), F.substring(href, 1, len("yyyy-MM-dd/")))
    year = F.when((kind == "root") & href.rlike(YEAR_LINK_PATTERN), href)
    return (links.select(F.concat("url", F.coalesce(day, year)).alias("url"),
                         F.when(day.isNotNull(), F.lit("day")).otherwise(F.lit("year")).alias("kind"))
            .where("url is not null").distinct())


def crawl_from_root(spark: SparkSession, fetch: Callable[[DataFrame, str], DataFrame], folder: str,
                    root: str = ARCHIVE_ROOT) -> DataFrame:
    """One row per visited address: ``url``, ``kind``, ``outcome`` and, for a fetched day, ``n_files``.

    ``fetch`` takes a table of ``url`` and a path, and stores one result for each there (``url``,
    ``status``, ``content``), as ``fetch_files`` does.  Every address is visited once.  The
    addresses of all listed files are written to ``<folder>/files``.
    """
    frontier, turn, visits = spark.createDataFrame([(root, "root")], "url string, kind string"), 0, f"{folder}/visits"
    while not frontier.isEmpty():
        pages = frontier.join(fetch(frontier, f"{folder}/pages/{turn}"), "url", "left")
        documents = F.split(F.coalesce("content", F.lit("")), DOCUMENT_BREAK)
        found = F.array_distinct(F.flatten(F.transform(documents, hrefs)))
        files = F.filter("links", lambda x: x.contains(".csv"))
        outcome = (F.when(F.col("status") == 200, F.lit("fetched")).when(F.col("status") == 404, F.lit("missing"))
                   .otherwise(F.lit("failed")))
        (pages.select("url", "kind", outcome.alias("outcome"), found.alias("links"))
         .withColumn("n_files", F.when((F.col("kind") == "day") & (F.col("outcome") == "fetched"), F.size(files)).cast("long"))
         .write.parquet(f"{visits}/turn={turn}"))
        new = spark.read.parquet(f"{visits}/turn={turn}").select("url", "kind", F.explode("links").alias("href"))
        _followed(new).join(spark.read.parquet(visits).select("url"), "url", "left_anti").write.parquet(f"{folder}/frontier/{turn}")
        frontier, turn = spark.read.parquet(f"{folder}/frontier/{turn}"), turn + 1
    visited = spark.read.parquet(visits)
    (visited.where("kind = 'day'").select("url", F.explode("links").alias("href")).where(F.col("href").contains(".csv"))
     .select(F.concat("url", "href").alias("url")).write.parquet(f"{folder}/files"))
    return visited.select("url", "kind", "outcome", "n_files")

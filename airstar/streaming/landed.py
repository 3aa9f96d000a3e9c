"""Keeping the landed raw-file table current from the download stream.

Each micro-batch is reduced to its newest copy per file name, then merged with
the stored copies of the days it touches: the greater (run_id, fetched_at,
file_id) wins, so a repeated row changes nothing.  Only the touched day
partitions are rewritten (dynamic partition overwrite), going through a
per-batch staging folder because Spark cannot overwrite a table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.paths import file_day, folder_of_url
from airstar.sources.landing import LANDED_COLUMNS, day_slice, newest_copy_order
from airstar.sources.tables import path_exists
from airstar.streaming.ingest import RAW_SCHEMA

_KEEP = ["file_id", "run_id", "fetched_at", "url", "content"]


def _newest(rows: DataFrame) -> DataFrame:
    best = (rows.groupBy("file_name")
            .agg(F.max_by(F.struct(*_KEEP), newest_copy_order()).alias("c")))
    return best.select("file_name", *[F.col(f"c.{c}").alias(c) for c in _KEEP])


def upsert_landed(spark: SparkSession, batch: DataFrame, table: str, staging: str) -> None:
    """Merge one batch of downloads into the landed table at ``table``."""
    fresh = _newest(batch.select("file_name", *_KEEP)).withColumn(
        "day", file_day(F.col("file_name")))
    fresh = fresh.persist()
    try:
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        merged = fresh
        if path_exists(spark, table):
            stored = spark.read.parquet(table)
            touched = F.col("day").isin([d for d in days if d is not None])
            if None in days:
                touched = touched | F.col("day").isNull()
            old = stored.where(touched).select("file_name", *_KEEP, "day")
            merged = _newest(old.unionByName(fresh).drop("day")).withColumn(
                "day", file_day(F.col("file_name")))
        merged = merged.withColumn("folder", folder_of_url(F.col("url")))
        merged.write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)
        # A large day spreads over several tasks.
        (staged.repartition("day", day_slice(staged)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    finally:
        fresh.unpersist()


def landed_stream(spark: SparkSession, drop_dir: str, table: str, checkpoint: str,
                  staging_root: str, files_per_batch: int = 8) -> DataFrame:
    """Run the upserting stream over everything available; return the landed table.

    Several arrival files may form one micro-batch: within a batch and against
    the stored copy the greatest (run_id, fetched_at, file_id) wins, so the
    grouping of arrivals never changes the result.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_landed(spark, batch, table, f"{staging_root}/epoch={epoch_id}")

    query = (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(drop_dir).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table).select(*LANDED_COLUMNS)

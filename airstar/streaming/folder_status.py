"""Folder completion tracked from the fetch log as a stream.

Per-URL state (settled yet? highest run?) is kept by Spark's own streaming
aggregation, keyed by (folder, url) and checkpointed in its state store, so it
scales with the number of URLs and survives restarts.  In update mode each
micro-batch emits only the URLs whose state changed; ``foreachBatch`` merges
them into a URL table partitioned by folder (rewriting only touched folders)
and refreshes the touched folders' status.  A settled URL stays settled, but a
complete folder becomes incomplete again when a new URL of it arrives unsettled.
Duplicate log rows and arrival order do not matter, because both aggregates (max)
are idempotent and order-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.operators.archive import SETTLED_STATUSES
from airstar.sources.tables import path_exists

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

STATUS_COLUMNS = ["folder", "n_urls", "n_settled", "n_failed", "complete", "last_run"]


def _status(urls: DataFrame) -> DataFrame:
    return (urls.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_urls"),
                 F.count_if(F.col("settled")).alias("n_settled"),
                 F.max("last_run").alias("last_run"))
            .withColumn("n_failed", F.col("n_urls") - F.col("n_settled"))
            .withColumn("complete", F.col("n_failed") == 0)
            .select(*STATUS_COLUMNS))


def merge_url_updates(spark: SparkSession, updates: DataFrame, root: str, epoch: int) -> None:
    """Upsert changed URL states, then refresh the status of the touched folders."""
    urls_path, status_path = f"{root}/urls", f"{root}/status"
    updates = updates.persist()
    try:
        folders = [r["folder"] for r in updates.select("folder").distinct().collect()]
        touched = F.col("folder").isin(folders)
        merged = updates
        if path_exists(spark, urls_path):
            old = (spark.read.parquet(urls_path).where(touched)
                   .join(updates.select("folder", "url"), ["folder", "url"], "left_anti"))
            merged = old.unionByName(updates)
        stage = f"{root}/staging/epoch={epoch}"
        merged.write.mode("overwrite").parquet(f"{stage}/urls")
        (spark.read.parquet(f"{stage}/urls").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(urls_path))
        (_status(spark.read.parquet(urls_path).where(touched)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("folder")
         .parquet(status_path))
    finally:
        updates.unpersist()


def folder_status_stream(spark: SparkSession, drop_dir: str, root: str,
                         checkpoint: str, files_per_batch: int = 8) -> DataFrame:
    """Run over everything available in ``drop_dir``; return the folder status table.

    Several arrival files may form one micro-batch: the per-URL state is a
    maximum, so grouping arrivals differently never changes the result.
    """
    log = (spark.readStream.schema(FETCH_LOG_SCHEMA)
           .option("maxFilesPerTrigger", files_per_batch).parquet(drop_dir))
    per_url = (log.groupBy("folder", "url")
               .agg(F.max(F.col("http_status").isin(*SETTLED_STATUSES).cast("int"))
                    .alias("settled_flag"),
                    F.max("run_id").alias("last_run")))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        updates = batch.select("folder", "url",
                               (F.coalesce(F.col("settled_flag"), F.lit(0)) == 1)
                               .alias("settled"), "last_run")
        merge_url_updates(spark, updates, root, epoch_id)

    query = (per_url.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/status").select(*STATUS_COLUMNS)

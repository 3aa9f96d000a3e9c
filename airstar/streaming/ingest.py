"""Continuous ingestion of downloads with Structured Streaming.

Downloads arrive as Parquet files in a drop folder, one file per crawl run, oldest
first.  A micro-batch takes one run or several (``maxFilesPerTrigger``); the tables
come out the same, as ``load_runs`` gives every key to the first run that supplies it.
The streaming checkpoint commits a batch only after ``foreachBatch`` returns, that is
after its facts are written; a restart resumes at the first uncommitted run, and
loading a half-loaded batch again adds only what is missing.

No streaming state or watermark is needed: a file is never split across
batches, and a watermark would drop back-filled days that must be accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airstar.plans.runs import load_runs
from airstar.plans.warehouse import Warehouse

RAW_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])


def ingest_stream(spark: SparkSession, drop_dir: str, places: DataFrame, zones: DataFrame,
                  warehouse_root: str, checkpoint: str, files_per_batch: int = 1) -> Warehouse:
    """Process every download file in ``drop_dir`` not yet committed in ``checkpoint``.

    Runs with ``trigger(availableNow=True)``: everything available is processed
    in arrival order, then the query stops.  Calling it again later picks up
    only files that arrived since.
    """
    warehouse = Warehouse(spark, warehouse_root)

    def load(batch: DataFrame, epoch_id: int) -> None:
        # A micro-batch belongs to a session without adaptive execution, so it is stored as it
        # comes and read back by the caller's session, which shuffles it.
        downloads = f"{warehouse_root}/downloads/batch_id={epoch_id}"
        batch.write.mode("overwrite").parquet(downloads)
        load_runs(warehouse, spark.read.schema(RAW_SCHEMA).parquet(downloads), places, zones, epoch_id)

    stream = (spark.readStream.schema(RAW_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(drop_dir))
    query = (stream.writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return warehouse

"""Insert-if-absent loading into Parquet tables.

Parquet has no key constraints, so a load is an anti-join of the batch against
the stored keys followed by an append.  Stored rows are never updated, which
makes every load idempotent: loading the same batch twice adds nothing.  Fact
tables are partitioned by ``day_id``; the anti-join reads only the stored
days the batch touches.  This is correct for one writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.functions.timekeys import day_id
from airstar.sources.tables import path_exists


def read_stored(spark: SparkSession, path: str,
                schema: T.StructType | None = None) -> DataFrame | None:
    """A stored table, or None when it was never written.

    With a schema the read never depends on inference, so a table whose
    loads have all been empty still reads as an empty table.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


ROWS_PER_FILE = 5_000_000


def day_rows(batch: DataFrame) -> dict[int, int]:
    """Rows per ``day_id``; the days are bounded by the calendar, not by the number of rows."""
    return {r["day_id"]: r["count"] for r in batch.groupBy("day_id").count().collect()}


def touched_days(stored: DataFrame, batch: DataFrame, n_rows: dict[int, int] | None = None) -> DataFrame:
    """The stored rows of the days that the batch has rows for; other partitions aren't read."""
    return stored.where(F.col("day_id").isin(list(day_rows(batch) if n_rows is None else n_rows)))


def write_days(rows: DataFrame, keys: list[str], path: str, n_rows: dict[int, int], mode: str = "append",
               rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store facts by day, each day in as many files as its number of rows asks for.

    Rows of a large day are dealt out by a hash of their whole key, so its files are
    alike even when one location holds a large share of them.
    """
    large = {day: -(-n // rows_per_file) for day, n in n_rows.items() if n > rows_per_file}
    part = F.lit(0)
    if large:
        slices = F.create_map(*[F.lit(x) for item in large.items() for x in item])
        part = F.pmod(F.xxhash64(*keys), F.coalesce(slices[F.col("day_id")], F.lit(1)))
    (rows.repartition("day_id", part).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("day_id").parquet(path))


def insert_if_absent(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                     partition_by: str | None = None,
                     schema: T.StructType | None = None,
                     n_rows: dict[int, int] | None = None) -> None:
    """Append the batch rows whose key the stored table lacks.

    ``batch`` must already hold one row per key (the first row for a key wins
    upstream).  With ``partition_by='day_id'`` the batch gets a day column
    from ``time_id`` and the stored keys are read only for the batch's days.  ``n_rows``
    may name these days, with about how many rows each has.
    """
    if partition_by == "day_id" and "day_id" not in batch.columns:
        batch = batch.withColumn("day_id", day_id(F.col("time_id")))
    if schema is not None and partition_by == "day_id":
        schema = T.StructType(schema.fields + [T.StructField("day_id", T.IntegerType())])
    if partition_by == "day_id" and n_rows is None:
        n_rows = day_rows(batch)
    stored = read_stored(spark, path, schema)
    new_rows = batch
    if stored is not None:
        stored_keys = stored
        if partition_by == "day_id":
            stored_keys = touched_days(stored, batch, n_rows)
        join_keys = keys + (["day_id"] if partition_by == "day_id" else [])
        new_rows = batch.join(stored_keys.select(*join_keys), join_keys, "left_anti")
    if partition_by == "day_id":
        write_days(new_rows, keys, path, n_rows)
    else:
        new_rows.write.mode("append").parquet(path)

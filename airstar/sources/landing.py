"""Landing raw downloads: one copy per file name, the newest download wins.

A file can be downloaded more than once (an identical repeat, or a later copy
with late readings appended).  The landed table keeps exactly one row per
``file_name``: the copy with the highest ``(run_id, fetched_at, file_id)``.
Its content is kept byte for byte.  The table is written partitioned by the
file's day, so later jobs prune by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions.paths import file_day, file_sensor_id, folder_of_url, type_token

FILES_PER_SLICE = 16_384   # downloads stored together: about 100 MB at their usual size
LANDED_COLUMNS = ["file_name", "folder", "day", "file_id", "run_id", "content"]


def newest_copy_order() -> F.Column:
    """Ordering of the copies of one file: later run, then later fetch, then id."""
    return F.struct("run_id", "fetched_at", "file_id")


def day_slice(files: DataFrame, files_per_slice: int = FILES_PER_SLICE) -> F.Column:
    """Which slice of its day a file belongs to, by a hash of its name.

    Days are measured first, which reads the file names only.  Most of them are a single slice;
    the others get as many as their number of files asks for.
    """
    day = file_day(F.col("file_name"))
    counts = files.groupBy(F.coalesce(day.cast("string"), F.lit("")).alias("day")).count()
    large = {r["day"]: -(-r["count"] // files_per_slice) for r in counts.where(F.col("count") > files_per_slice).collect()}
    slices = F.lit(1)  # still a hash, as Spark would drop a constant from the keys of the shuffle
    if large:
        sizes = F.create_map(*[F.lit(x) for item in large.items() for x in item])
        slices = F.coalesce(sizes[F.coalesce(day.cast("string"), F.lit(""))], slices)
    return F.pmod(F.xxhash64("file_name"), slices).cast("int")


def land_raw_files(raw: DataFrame, files_per_slice: int = FILES_PER_SLICE) -> DataFrame:
    """One row per file_name with the newest copy's id, run and content.

    The text is read once and moves through exactly one shuffle, by day and
    slice of the day.  The window that keeps the newest copy has both among its
    keys, so it needs no second exchange.  Writing by day thus produces one file for
    a small day, and a large day is shared by as many tasks as it has slices.
    """
    keyed = raw.select("file_name", "file_id", "run_id", "fetched_at", "url", "content",
                       file_day(F.col("file_name")).alias("day"), day_slice(raw, files_per_slice).alias("slice"))
    spread = keyed.repartition("day", "slice")
    newest = Window.partitionBy("day", "slice", "file_name").orderBy(
        F.col("run_id").desc(), F.col("fetched_at").desc(), F.col("file_id").desc())
    return (spread.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1)
            .select("file_name", folder_of_url(F.col("url")).alias("folder"), "day",
                    "file_id", "run_id", "content"))


def write_landed(landed: DataFrame, path: str) -> None:
    """Store the landed table partitioned by day (one file for a small day)."""
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(path))


def file_catalog(raw: DataFrame) -> DataFrame:
    """Name parts of every landed file: day, type token, sensor id, indoor flag, copies."""
    return (raw.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("run_id").alias("first_run"),
                 F.max("run_id").alias("last_run"))
            .select("file_name",
                    file_day(F.col("file_name")).alias("day"),
                    type_token(F.col("file_name")).alias("type_token"),
                    file_sensor_id(F.col("file_name")).alias("sensor_id"),
                    F.col("file_name").contains("indoor").alias("is_indoor"),
                    "n_copies", "first_run", "last_run"))

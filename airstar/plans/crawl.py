"""One crawl of the archive: register folders, list their files, take downloads, mark folders.

The ledger is a small table of (folder, processed).  Each crawl writes a new
version of it below the run folder rather than updating rows in place, and a
folder once processed never reverts.  Manifests are written per folder, and
the manifests of folders that became processed are discarded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.functions.paths import base_name
from airstar.operators.archive import (build_download_manifest, discover_folders,
                                       folder_completion, mark_processed, pending_folders,
                                       register_new_folders)
from airstar.operators.readings import validate_headers
from airstar.plans.warehouse import Warehouse, build_warehouse
from airstar.sources.tables import path_exists


def parse_request_date(text: str) -> dt.date:
    """Strict yyyy-MM-dd on the driver: a run request is checked before any write."""
    if not isinstance(text, str) or len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"not a yyyy-MM-dd date: {text!r}")
    return dt.date.fromisoformat(text)


def validated_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Both ends as dates; a reversed range is valid and holds no day."""
    return parse_request_date(start), parse_request_date(end)


def write_ledger(spark: SparkSession, ledger: DataFrame, path: str) -> DataFrame:
    """Store a ledger version and return it as read back."""
    ledger.select("folder", "processed").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def register_folders(spark: SparkSession, pages: DataFrame, ledger: DataFrame,
                     start: dt.date, end: dt.date, path: str) -> DataFrame:
    """Add the range's newly discovered folders as unprocessed; write the ledger.

    Registering again with the same inputs adds nothing, because only folders
    the ledger lacks are added.
    """
    updated = register_new_folders(discover_folders(pages), ledger, start, end)
    return write_ledger(spark, updated, path)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("gz", T.BooleanType()), T.StructField("folder", T.StringType()),
])


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Store the download manifest, one folder per archive folder."""
    (manifest.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("folder").parquet(path))
    return read_manifest(manifest.sparkSession, path)


def discard_manifests(spark: SparkSession, manifest_path: str, ledger: DataFrame) -> None:
    """Drop the manifest folders of processed folders (folders this run wrote)."""
    if not path_exists(spark, manifest_path):
        return
    done = ledger.where(F.col("processed")).select("folder")
    kept = read_manifest(spark, manifest_path).join(done, "folder", "left_anti")
    tmp = manifest_path.rstrip("/") + "_kept"
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("folder").parquet(tmp))
    # Static overwrite: folders absent from the kept rows disappear.
    (read_manifest(spark, tmp).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("folder")
     .parquet(manifest_path))


def run_for_date_range(spark: SparkSession, pages: DataFrame, ledger: DataFrame,
                       fetch_log: DataFrame, raw: DataFrame, places: DataFrame,
                       zones: DataFrame, start: str, end: str, run_dir: str) -> DataFrame:
    """The whole daily job for a date range; one row per pending folder.

    Folders pending from earlier runs outside the range are processed too.
    Downloads are the landed copies of manifest URLs; they are loaded as the
    batch job does, and only afterwards are complete folders marked processed.
    """
    lo, hi = validated_range(start, end)
    registered = register_folders(spark, pages, ledger, lo, hi, f"{run_dir}/ledger_registered")
    pending = pending_folders(registered)
    manifest = write_manifest(build_download_manifest(pending, pages), f"{run_dir}/manifest")
    downloads = raw.join(manifest.select("url"), "url", "left_semi")
    wh: Warehouse = build_warehouse(spark, downloads, places, zones, f"{run_dir}/warehouse")
    marked = write_ledger(spark, mark_processed(registered, folder_completion(fetch_log)),
                          f"{run_dir}/ledger")
    discard_manifests(spark, f"{run_dir}/manifest", marked)

    listed = build_download_manifest(pending, pages)
    n_listed = listed.groupBy("folder").agg(F.count(F.lit(1)).alias("n_listed"))
    landed_names = (raw.select("url", "file_name")
                    .join(listed.select("url", "folder"), "url")
                    .select("folder", "file_name").distinct())
    valid = validate_headers(wh.landed()).select("file_name", "valid")
    per_folder = (landed_names.join(valid, "file_name", "left")
                  .groupBy("folder")
                  .agg(F.count(F.lit(1)).alias("n_landed"),
                       F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("n_valid")))
    zero = F.lit(0).cast("long")
    return (pending.join(marked, "folder", "left")
            .join(n_listed, "folder", "left").join(per_folder, "folder", "left")
            .select("folder", F.coalesce(F.col("processed"), F.lit(False)).alias("processed"),
                    F.coalesce(F.col("n_listed"), zero).alias("n_listed"),
                    F.coalesce(F.col("n_landed"), zero).alias("n_landed"),
                    F.coalesce(F.col("n_valid"), zero).alias("n_valid")))


def downloaded_files(results: DataFrame, run_id: int) -> DataFrame:
    """Readable downloads as raw files, named by the last part of their URL.

    If two URLs share that name, the higher one counts.
    """
    readable = results.where(F.col("content").isNotNull())
    chosen = readable.groupBy(base_name(F.col("url")).alias("file_name")).agg(F.max("url").alias("url"))
    return readable.join(chosen, "url").select(
        F.xxhash64("url").alias("file_id"), "file_name", "url", F.lit(run_id).cast("long").alias("run_id"),
        F.localtimestamp().alias("fetched_at"), "content")


def ingest_archive(wh: Warehouse, pages: DataFrame, ledger: DataFrame, fetch: Callable[[DataFrame, str], DataFrame],
                   places: DataFrame, zones: DataFrame, start: str, end: str, run_dir: str) -> DataFrame:
    """Crawl the archive into ``wh``; returns the ledger as it stands afterwards.

    ``fetch`` takes the manifest and a path, and stores one result per URL there.
    Folders whose listed files were all delivered or don't exist (200 or 404) are
    marked processed, after loading; the others are fetched again by the next
    crawl, which gets the returned ledger.  Stored rows never change.
    """
    spark = wh.spark
    registered = register_folders(spark, pages, ledger, *validated_range(start, end), f"{run_dir}/ledger_registered")
    manifest = write_manifest(build_download_manifest(pending_folders(registered), pages), f"{run_dir}/manifest")
    results = fetch(manifest, f"{run_dir}/downloads")
    run = wh.next_batch_id()
    build_warehouse(spark, downloaded_files(results, run), places, zones, wh.root, batch_id=run)
    answers = manifest.join(results, "url").select(
        "folder", "url", F.col("status").alias("http_status"), F.lit(run).alias("run_id"))
    return write_ledger(spark, mark_processed(registered, folder_completion(answers)), f"{run_dir}/ledger")

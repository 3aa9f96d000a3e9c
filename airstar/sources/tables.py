"""Reading the input tables of a data folder and fingerprinting them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Inputs of the warehouse build; their fingerprint names a materialised warehouse.
WAREHOUSE_INPUTS = ("raw_files", "place_boundaries", "timezone_boundaries")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the paths with their sizes and modification times.

    Uses the Hadoop file system of the session, so it works for any storage
    Spark can read; only file metadata is touched, never the data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        digest.update(qualified.toString().encode())
        found, files = [], fs.listFiles(qualified, True)  # at any depth
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()};")
        digest.update("".join(sorted(found)).encode())
    return digest.hexdigest()[:24]


def path_exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path.getFileSystem(conf).exists(path)


def write_marker(spark: SparkSession, p: str) -> None:
    """Create an empty marker file (used to mark a finished materialisation)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(p)
    path.getFileSystem(conf).create(path, True).close()


def list_names(spark: SparkSession, p: str) -> list[str]:
    """Names of the entries of a folder (metadata only); empty when it is absent."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def file_sizes(spark: SparkSession, p: str) -> dict[str, int]:
    """Bytes of each entry of a folder, by name (metadata only)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName(): s.getLen() for s in fs.listStatus(path)}

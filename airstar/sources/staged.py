"""Comma-separated exports of warehouse tables, and reading them back with fixed types.

NULL and '' must stay apart through a CSV round trip.  Spark writes an empty
string as ``""`` and, by default, NULL as an empty field, which reads back as
NULL for both.  Writing and reading with ``nullValue='\\N'`` keeps them apart.
Values with commas, quotes or line breaks are quoted, blanks are kept, and a text
that starts with a backslash gets a second one, so none looks like a NULL; text is UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.sources.tables import path_exists

NULL_TOKEN = "\\N"
SPARE_COLUMNS = 8
CSV_OPTIONS = {"header": "true", "nullValue": NULL_TOKEN, "encoding": "UTF-8", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to texts that start with a backslash."""
    return df.withColumns({f.name: F.when(F.col(f.name).startswith("\\"), change(F.col(f.name))).otherwise(F.col(f.name))
                           for f in df.schema if isinstance(f.dataType, T.StringType)})


def _escaped(df: DataFrame) -> DataFrame:
    return _texts(df, lambda x: F.concat(F.lit("\\"), x))


def _unescaped(df: DataFrame) -> DataFrame:
    return _texts(df, lambda x: F.substring(x, 2, (1 << 31) - 1))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as comma CSV with a header, replacing what was there."""
    _escaped(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged CSV folder with its fixed schema, failing on malformed rows.

    Columns are bound by header name, not position: staged batches may list
    their columns in any order, and Spark checks every file's header against
    the schema names.
    """
    stored = (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
              .option("enforceSchema", "false").schema(schema).csv(path))
    return _unescaped(stored)


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged CSV whose files may differ in column order or omit measures.

    Every file's values are bound to the table's columns by the file's own header;
    columns that it lacks are NULL.  The executors find the headers: each row of a table
    has a numeric key, so the header is the line of a file without any number.  Up to
    ``SPARE_COLUMNS`` columns that the table doesn't know are passed over.
    """
    cells = [f"_{i}" for i in range(len(schema) + SPARE_COLUMNS)]
    lines = (spark.read.options(**CSV_OPTIONS | {"header": "false", "recursiveFileLookup": "true"})
             .schema(", ".join(f"{c} string" for c in cells)).csv(path)
             .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file")))
    is_header = ~F.exists("cells", lambda x: F.coalesce(x.rlike(r"^-?[0-9]+\z"), F.lit(False)))
    headers = lines.where(is_header).select("file", F.col("cells").alias("names"))
    rows = lines.where(~is_header).join(headers, "file", "left")
    names = F.coalesce("names", F.raise_error(F.concat(F.lit("no header in "), "file")).cast("array<string>"))
    texts = rows.select("cells", names.alias("names")).select(
        *[F.get("cells", (F.array_position("names", f.name) - 1).cast("int")).alias(f.name) for f in schema.fields])
    return _unescaped(texts).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    schema: T.StructType) -> None:
    """Stage rows as CSV, one for each key, skipping keys already staged in ``path``."""
    rows = df.dropDuplicates(keys)
    if path_exists(spark, path):
        staged = read_csv(spark, path, schema).select(*keys)
        rows = rows.join(staged, keys, "left_anti")
    _escaped(rows).write.mode("append").options(**CSV_OPTIONS).csv(path)


def bag_digest(df: DataFrame) -> str:
    """64 hex characters naming the bag of rows: equal for any order, else different.

    Each row is rendered as JSON (absent fields for NULL, so NULL and '' differ)
    and hashed twice; the sums of the hashes and the row count are combined
    on the executors, and only the resulting digest reaches the driver.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(row).cast("decimal(20,0)")).alias("h1"),
                 F.sum(F.crc32(row).cast("decimal(20,0)")).alias("h2"))
    text = F.concat_ws(":", F.col("n").cast("string"), F.coalesce(F.col("h1"), F.lit(0))
                       .cast("string"), F.coalesce(F.col("h2"), F.lit(0)).cast("string"))
    return agg.select(F.sha2(text, 256)).first()[0]


def export_named_batch(df: DataFrame, folder: str) -> tuple[str, str]:
    """Write ``df`` under ``folder/<digest>``; a retry overwrites the same files."""
    name = bag_digest(df)
    path = f"{folder.rstrip('/')}/{name}"
    write_csv(df, path)
    return name, path

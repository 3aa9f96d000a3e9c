"""Data-quality reports over landed files, parsed readings and hourly means.

Per-file figures come from cheap sources where possible: the number of kept
readings of a file is the sum of ``n_readings`` over its hourly rows, and its
hour count is the number of those rows, so reports never re-parse files that
the warehouse build already averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.functions.paths import type_token
from airstar.functions.timekeys import time_id
from airstar.operators.readings import data_lines, file_headers, read_sensor_csv
from airstar.sources.landing import newest_copy_order


def _copies(raw: DataFrame) -> DataFrame:
    """First and last download of every file fetched at least twice.

    Repeated names are found from the narrow columns first; only their rows
    carry text into the aggregation that picks the first and last copy.
    """
    repeated = (raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2))
    fields = F.struct("file_id", "run_id", "content")
    return (raw.join(repeated, "file_name", "left_semi")
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min_by(fields, newest_copy_order()).alias("first"),
                 F.max_by(fields, newest_copy_order()).alias("last")))


def late_readings_report(raw: DataFrame) -> DataFrame:
    """Lines and new hours added by the latest copy of each re-downloaded file."""
    copies = _copies(raw)
    both = copies.select("file_name", F.posexplode(F.array("first.content", "last.content"))
                         .alias("is_last", "content"))
    kept = F.col("reason").isNull()
    new_hours = (read_sensor_csv(both, with_reason=True, keep=("is_last",))
                 .groupBy("file_name", time_id(F.col("timestamp")).alias("time_id"))
                 .agg(F.count_if(kept & (F.col("is_last") == 0)).alias("n_first"),
                      F.count_if(kept & (F.col("is_last") == 1)).alias("n_last"))
                 .where((F.col("n_first") == 0) & (F.col("n_last") > 0))
                 .groupBy("file_name").agg(F.count(F.lit(1)).alias("new_hours")))
    files = copies.select("file_name", F.col("first.run_id").alias("first_run"), F.col("last.run_id").alias("last_run"),
                          data_lines(F.col("first.content")).alias("first_lines"),
                          data_lines(F.col("last.content")).alias("last_lines"),
                          (F.col("first.content") == F.col("last.content")).alias("identical"))
    return (files.join(new_hours, "file_name", "left")
            .select("file_name", "first_run", "last_run", "first_lines", "last_lines",
                    (F.col("last_lines") - F.col("first_lines")).alias("added_lines"),
                    F.coalesce("new_hours", F.lit(0).cast("long")).alias("new_hours"), "identical"))


def location_coordinate_conflicts(readings: DataFrame) -> DataFrame:
    """Locations reported with more than one coordinate pair, and the pair kept.

    Lines are first reduced to one row per (location, file, pair) with the
    pair's first line, so the distinct counts run over that small table.
    """
    rows = readings.where(F.col("location_id").isNotNull() & F.col("lat").isNotNull()
                          & F.col("lon").isNotNull())
    per_file = (rows.groupBy("location_id", "file_name", "lat", "lon")
                .agg(F.min("line_no").alias("line_no")))
    return (per_file.groupBy("location_id")
            .agg(F.count_distinct("lat", "lon").alias("n_pairs"),
                 F.count_distinct("file_name").alias("n_files"),
                 F.min_by(F.struct("lat", "lon"), F.struct("file_name", "line_no")).alias("k"))
            .where(F.col("n_pairs") >= 2)
            .select("location_id", "n_pairs", "n_files",
                    F.col("k.lat").alias("latitude"), F.col("k.lon").alias("longitude")))


def sensor_type_conflicts(readings: DataFrame) -> DataFrame:
    """Sensors whose lines name several type texts, and the text the warehouse keeps."""
    per_file = (readings.where(F.col("sensor_id").isNotNull())
                .groupBy("sensor_id", "file_name", "sensor_type")
                .agg(F.min("line_no").alias("line_no")))
    return (per_file.groupBy("sensor_id")
            .agg(F.array_sort(F.collect_set("sensor_type")).alias("types"),
                 F.min_by("sensor_type", F.struct("file_name", "line_no")).alias("kept"))
            .where(F.size("types") >= 2))


def per_file_quality(landed: DataFrame, hourly: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per landed file: valid flag, data lines, kept, incomplete, implausible, hours."""
    files = file_headers(landed).select("file_name", "folder", "valid", "n_data_lines")
    kept = (hourly.groupBy("file_name")
            .agg(F.sum("n_readings").alias("n_kept"), F.count(F.lit(1)).alias("n_hours")))
    bad = (rejected.groupBy("file_name")
           .agg(F.count_if(F.col("reason") == "incomplete").alias("n_incomplete"),
                F.count_if(F.col("reason") == "implausible").alias("n_implausible")))
    zero = F.lit(0).cast("long")
    return (files.join(kept, "file_name", "left").join(bad, "file_name", "left")
            .select("file_name", "folder", "valid",
                    F.when(F.col("valid"), F.col("n_data_lines")).otherwise(zero)
                    .alias("n_lines"),
                    F.coalesce(F.col("n_kept").cast("long"), zero).alias("n_kept"),
                    F.coalesce(F.col("n_hours"), zero).alias("n_hours"),
                    F.coalesce(F.col("n_incomplete"), zero).alias("n_incomplete"),
                    F.coalesce(F.col("n_implausible"), zero).alias("n_implausible")))


def folder_quality_report(listed: DataFrame, file_quality: DataFrame) -> DataFrame:
    """Per folder with a listed file: listed, landed, valid, lines, kept, hours."""
    n_listed = listed.groupBy("folder").agg(F.count(F.lit(1)).alias("n_listed"))
    per_folder = (file_quality.groupBy("folder")
                  .agg(F.count(F.lit(1)).alias("n_landed"),
                       F.count_if(F.col("valid")).alias("n_valid"),
                       F.sum("n_lines").alias("n_lines"),
                       F.sum("n_kept").alias("n_kept"),
                       F.sum("n_hours").alias("n_hours")))
    zero = F.lit(0).cast("long")
    return (n_listed.join(per_folder, "folder", "left")
            .select("folder", "n_listed",
                    *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                      for c in ("n_landed", "n_valid", "n_lines", "n_kept", "n_hours")]))


def reading_quality_by_type(file_quality: DataFrame) -> DataFrame:
    """Per sensor type token: files, invalid files, lines, kept and rejected lines."""
    return (file_quality.groupBy(type_token(F.col("file_name")).alias("type_token"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(~F.col("valid")).alias("n_invalid"),
                 F.sum("n_lines").cast("long").alias("n_lines"),
                 F.sum("n_kept").cast("long").alias("n_kept"),
                 F.sum("n_incomplete").cast("long").alias("n_incomplete"),
                 F.sum("n_implausible").cast("long").alias("n_implausible")))

"""The three dimensions: time (sparse hours), sensor and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.functions.paths import is_indoor
from airstar.functions.timekeys import calendar_fields, hour_start
from airstar.operators.facts import FILE_ORDER
from airstar.operators.geo import assign_timezone, reverse_geocode
from airstar.schemas import LOCATION


def time_dimension(hourly: DataFrame) -> DataFrame:
    """Every hour with a surviving reading, with its UTC calendar fields."""
    hours = hourly.select("time_id").distinct()
    ts = hour_start(F.col("time_id"))
    cal = calendar_fields(ts)
    return hours.select(F.col("time_id").cast("int").alias("time_id"),
                        ts.alias("timestamp"),
                        cal["year"].alias("year"), cal["month"].alias("month"),
                        cal["day_of_week"].alias("day_of_week"),
                        cal["isweekend"].alias("isweekend"))


def first_lines(readings: DataFrame, keys: list[str], values: list[str],
                order: tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """Per key: the values of its first line by ``order`` and line_no, with the columns of ``order``.

    Two steps keep the heavy pass a hash aggregation with a fixed-width
    buffer: per (key, file, values) the smallest line number (about one row
    per file), then per key the earliest of those few candidates.  A key
    with a very large share of the lines (a busy site) still forms only one
    small candidate row per file.
    """
    per_file = (readings.groupBy(*keys, *order, *values)
                .agg(F.min("line_no").alias("line_no")))
    best = (per_file.groupBy(*keys)
            .agg(F.min_by(F.struct(*values, *order),
                          F.struct(*order, "line_no")).alias("f")))
    return best.select(*keys, *[F.col(f"f.{v}").alias(v) for v in [*values, *order]])


def sensor_dimension(readings: DataFrame, order: tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """One record per sensor from its first raw line by ``order`` and line_no.

    Uses uncleaned lines, so a sensor whose readings were all dropped is kept.
    """
    first = first_lines(readings.where(F.col("sensor_id").isNotNull()), ["sensor_id"],
                        ["sensor_type"], order)
    return first.select("sensor_id", "sensor_type",
                        is_indoor(F.col("file_name")).alias("is_indoor"))


def location_coordinates(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each location's coordinates from its first line having id, lat and lon, for each value of ``keep``."""
    rows = readings.where(F.col("location_id").isNotNull() & F.col("lat").isNotNull()
                          & F.col("lon").isNotNull())
    first = first_lines(rows, [*keep, "location_id"], ["lat", "lon"])
    return first.select(*keep, "location_id", F.col("lat").alias("latitude"),
                        F.col("lon").alias("longitude"))


def location_dimension(coords: DataFrame, places: DataFrame, zones: DataFrame) -> DataFrame:
    """Geocoded locations with their timezone; unmatched locations have no row.

    Unknown city, state or country is '' and never NULL; unknown zipcode,
    country code or timezone is NULL.
    """
    return named_locations(reverse_geocode(coords, places), zones)


def named_locations(geo: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Location records of geocoded coordinates, one for each location, followed by the columns in ``keep``."""
    coords = geo.select("location_id", "latitude", "longitude")
    tz = assign_timezone(coords, zones).select("location_id", "timezone")
    joined = geo.join(tz, "location_id", "left")
    return joined.select(
        F.col("location_id").cast("int"), "latitude", "longitude",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("city", "country", "state")],
        "zipcode", "country_code", "timezone", *keep,
    ).select(*[F.col(f.name).cast(f.dataType) for f in LOCATION.fields], *keep)

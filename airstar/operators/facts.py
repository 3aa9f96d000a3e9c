"""Hourly means to fact rows, and the key checks that guard loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACT_KEYS = ["location_id", "time_id", "sensor_id"]


FILE_ORDER = ("file_name",)


def _first_file_wins(rows: DataFrame, values: list[str], order: tuple[str, ...]) -> DataFrame:
    """One row per fact key; when several files give a key, the lowest in ``order`` wins.

    A rank-1 window: one shuffle on the key and one sort, which Spark runs as
    a per-group limit; keys are (location, hour, sensor), so even a site with
    many sensors spreads over many groups.
    """
    first = Window.partitionBy(*FACT_KEYS).orderBy(*order)
    return (rows.withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") == 1).select(*FACT_KEYS, *values))


def concentration_facts(hourly: DataFrame, order: tuple[str, ...] = FILE_ORDER,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Particle facts: P1 and P2 hourly means of files that measure particles.

    A fact with neither value is dropped.  Keys are not checked here.
    """
    rows = (hourly.where(F.col("has_particles"))
            .select(*order, *FACT_KEYS, *keep,
                    F.col("p1").alias("p_1"), F.col("p2").alias("p_2"))
            .dropna(how="all", subset=["p_1", "p_2"]))
    return _first_file_wins(rows, ["p_1", "p_2", *keep], order)


def temperature_facts(hourly: DataFrame, order: tuple[str, ...] = FILE_ORDER,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Weather facts: temperature, humidity and pressure means of weather files.

    A fact with none of the three is dropped; negative temperatures stay.
    """
    cols = ["temperature", "humidity", "pressure"]
    rows = (hourly.where(F.col("has_weather"))
            .select(*order, *FACT_KEYS, *keep, *cols)
            .dropna(how="all", subset=cols))
    return _first_file_wins(rows, [*cols, *keep], order)


def _key_flags(facts: DataFrame, sensor: DataFrame, location: DataFrame,
               time: DataFrame) -> DataFrame:
    """Facts with three flags telling whether each dimension key exists.

    Left joins against the distinct dimension keys; the dimensions are far
    smaller than the facts, so adaptive execution broadcasts them once their
    measured size allows and shuffles otherwise.
    """
    s = sensor.select("sensor_id").distinct().withColumn("_s", F.lit(True))
    loc = location.select("location_id").distinct().withColumn("_l", F.lit(True))
    t = time.select("time_id").distinct().withColumn("_t", F.lit(True))
    return (facts.join(s, "sensor_id", "left")
            .join(loc, "location_id", "left")
            .join(t, "time_id", "left"))


def orphan_facts(kind: str, facts: DataFrame, sensor: DataFrame, location: DataFrame,
                 time: DataFrame) -> DataFrame:
    """Facts whose sensor, location or hour is missing, with what is missing."""
    flagged = _key_flags(facts, sensor, location, time)
    missing = F.array_compact(F.array(
        F.when(F.col("_s").isNull(), F.lit("sensor")),
        F.when(F.col("_l").isNull(), F.lit("location")),
        F.when(F.col("_t").isNull(), F.lit("time"))))
    return (flagged.where(F.col("_s").isNull() | F.col("_l").isNull() | F.col("_t").isNull())
            .select(F.lit(kind).alias("fact"), *FACT_KEYS, missing.alias("missing")))


def loadable_facts(facts: DataFrame, sensor: DataFrame, location: DataFrame,
                   time: DataFrame) -> DataFrame:
    """Facts whose three dimension keys all exist (semi joins)."""
    return (facts.join(sensor.select("sensor_id"), "sensor_id", "left_semi")
            .join(location.select("location_id"), "location_id", "left_semi")
            .join(time.select("time_id"), "time_id", "left_semi")
            .select(*facts.columns))

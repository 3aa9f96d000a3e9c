"""Questions answered from the loaded star schema.

Every query takes the five warehouse tables (a :class:`Warehouse`) plus its
parameters and returns a DataFrame.  Time ranges are half-open on the hour
start.  Catalyst cannot turn a filter on ``time.timestamp`` into a filter on
the fact table's keys, so each time-bounded query also filters the facts on
``time_id`` and on the ``day_id`` partition column: only the days in range are
read.  Dimensions join on their ids; adaptive execution broadcasts them when
their measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions.geometry import EARTH_RADIUS_KM, haversine_km
from airstar.functions.timekeys import (as_utc, day_range_filter, hour_range_filter,
                                        utc_date, utc_hour_of_day, year_bounds)
from airstar.plans.warehouse import Warehouse

DEFAULT_START = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)


def facts_in_range(wh: Warehouse, fact: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fact rows whose hour starts in [start, end), reading only the days in range."""
    start, end = as_utc(start), as_utc(end)
    df = wh.table(fact, with_day=True)
    return (df.where(day_range_filter(F.col("day_id"), start, end)
                     & hour_range_filter(F.col("time_id"), start, end))
            .drop("day_id"))


def _time_in_range(wh: Warehouse, start: dt.datetime, end: dt.datetime) -> DataFrame:
    start, end = as_utc(start), as_utc(end)
    return wh.table("time").where((F.col("timestamp") >= F.lit(start))
                                  & (F.col("timestamp") < F.lit(end)))


def locations_by_country(wh: Warehouse, year: int = 2024) -> DataFrame:
    """Distinct locations with a particle fact in the year, per non-empty country."""
    lo, hi = year_bounds(year)
    facts = facts_in_range(wh, "concentration", lo, hi).select("location_id", "time_id")
    t = wh.table("time").where(F.col("year") == year).select("time_id")
    loc = wh.table("location").where(F.col("country") != "").select("location_id", "country")
    return (facts.join(t, "time_id").join(loc, "location_id")
            .groupBy("country").agg(F.count_distinct("location_id").alias("n_locations")))


def approx_locations_by_country(wh: Warehouse, year: int = 2024,
                                log_buckets: int = 14) -> DataFrame:
    """locations_by_country with a distinct-count sketch, exact for small counts.

    Locations are first reduced to distinct (country, location) pairs per
    partition by the sketch's partial aggregation, so the shuffle is bounded
    by the sketch size, not the fact count.
    """
    lo, hi = year_bounds(year)
    facts = facts_in_range(wh, "concentration", lo, hi).select("location_id", "time_id")
    t = wh.table("time").where(F.col("year") == year).select("time_id")
    loc = wh.table("location").where(F.col("country") != "").select("location_id", "country")
    return (facts.join(t, "time_id").join(loc, "location_id")
            .groupBy("country")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("location_id", F.lit(log_buckets))).alias("n_locations")))


def locations_by_city(wh: Warehouse, year: int = 2024, country: str = "Veloria") -> DataFrame:
    """Distinct locations with a particle fact in the year, per named city of a country."""
    lo, hi = year_bounds(year)
    facts = facts_in_range(wh, "concentration", lo, hi).select("location_id", "time_id")
    t = wh.table("time").where(F.col("year") == year).select("time_id")
    loc = (wh.table("location").where((F.col("country") == country) & (F.col("city") != ""))
           .select("location_id", "city"))
    return (facts.join(t, "time_id").join(loc, "location_id")
            .groupBy("city").agg(F.count_distinct("location_id").alias("n_locations")))


def sensors_for_city(wh: Warehouse, year: int = 2024, country: str = "Veloria",
                     city: str = "Aldmere", start: dt.datetime = DEFAULT_START,
                     end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Distinct (sensor_type, location_id) with particle facts in a city and range."""
    facts = facts_in_range(wh, "concentration", start, end)
    t = _time_in_range(wh, start, end).where(F.col("year") == year).select("time_id")
    loc = (wh.table("location").where((F.col("country") == country) & (F.col("city") == city))
           .select("location_id"))
    s = wh.table("sensor").select("sensor_id", "sensor_type")
    return (facts.join(t, "time_id").join(loc, "location_id").join(s, "sensor_id")
            .select("sensor_type", "location_id").distinct())


def location_measurements(wh: Warehouse, location_id: int = 9001,
                          start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                          limit: int = 100) -> DataFrame:
    """The first ``limit`` particle facts of a location in range, in key order."""
    facts = facts_in_range(wh, "concentration", start, end).where(
        F.col("location_id") == location_id)
    t = _time_in_range(wh, start, end).select("time_id", "timestamp")
    loc = wh.table("location").where(F.col("location_id") == location_id).select("location_id")
    rows = facts.join(t, "time_id").join(loc, "location_id")
    return (rows.orderBy("time_id", "sensor_id").limit(limit)
            .select("p_1", "p_2", "timestamp"))


def city_measurements(wh: Warehouse, country: str = "Veloria", city: str = "Aldmere",
                      start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                      limit: int = 100) -> DataFrame:
    """The first ``limit`` particle facts of a city in range with coordinates."""
    facts = facts_in_range(wh, "concentration", start, end)
    t = _time_in_range(wh, start, end).select("time_id", "timestamp")
    loc = (wh.table("location").where((F.col("country") == country) & (F.col("city") == city))
           .select("location_id", "latitude", "longitude"))
    rows = facts.join(t, "time_id").join(loc, "location_id")
    return (rows.orderBy("location_id", "time_id", "sensor_id").limit(limit)
            .select("p_1", "p_2", "latitude", "longitude", "timestamp"))


def combined_measurements(wh: Warehouse, location_id: int = 9001,
                          start: dt.datetime = DEFAULT_START,
                          end: dt.datetime = DEFAULT_END,
                          coalesce_timestamp: bool = False) -> DataFrame:
    """Particle and weather facts of one location paired by hour (full outer join).

    Each side is filtered before the join; the pairing ignores sensor_id, so
    an hour with a particle and b weather sensors gives a*b rows.  The
    timestamp is the particle side's, NULL on weather-only rows, unless
    ``coalesce_timestamp`` takes the weather side's hour there.
    """
    t = _time_in_range(wh, start, end).select("time_id", "timestamp")
    a = (facts_in_range(wh, "concentration", start, end)
         .where(F.col("location_id") == location_id).join(t, "time_id")
         .select(F.col("location_id").alias("a_loc"), F.col("timestamp").alias("a_ts"),
                 "p_1", "p_2"))
    b = (facts_in_range(wh, "temperature", start, end)
         .where(F.col("location_id") == location_id).join(t, "time_id")
         .select(F.col("location_id").alias("b_loc"), F.col("timestamp").alias("b_ts"),
                 "temperature", "humidity", "pressure"))
    joined = a.join(b, (F.col("a_ts") == F.col("b_ts")) & (F.col("a_loc") == F.col("b_loc")),
                    "full_outer")
    ts = F.coalesce("a_ts", "b_ts") if coalesce_timestamp else F.col("a_ts")
    return joined.select("p_1", "p_2", "temperature", "humidity", "pressure",
                         ts.alias("timestamp"))


def available_hours(wh: Warehouse) -> DataFrame:
    """Every hour of the time dimension, newest first."""
    return wh.table("time").select("timestamp").orderBy(F.col("timestamp").desc())


def star_measurements(wh: Warehouse) -> DataFrame:
    """Particle facts flattened with their hour, place and sensor attributes."""
    t = wh.table("time").select("time_id", "timestamp", "year")
    loc = wh.table("location").select("location_id", "country", "state", "city", "timezone")
    s = wh.table("sensor")
    return (wh.table("concentration").join(t, "time_id").join(loc, "location_id")
            .join(s, "sensor_id")
            .select("location_id", "time_id", "sensor_id", "timestamp", "year", "country",
                    "state", "city", "timezone", "sensor_type", "is_indoor", "p_1", "p_2"))


def daily_city_means(wh: Warehouse) -> DataFrame:
    """Mean particle values per (country, city, UTC day); '' city is its own group."""
    t = wh.table("time").select("time_id", utc_date(F.col("timestamp")).alias("day"))
    loc = wh.table("location").select("location_id", "country", "city")
    return (wh.table("concentration").join(t, "time_id").join(loc, "location_id")
            .groupBy("country", "city", "day")
            .agg(F.avg("p_1").alias("mean_p_1"), F.avg("p_2").alias("mean_p_2"),
                 F.count(F.lit(1)).alias("n_facts"),
                 F.count_distinct("location_id").alias("n_locations")))


def hourly_profile_by_city(wh: Warehouse) -> DataFrame:
    """Mean fine particles per (country, city, UTC hour of day)."""
    t = wh.table("time").select("time_id",
                                utc_hour_of_day(F.col("timestamp")).alias("hour_of_day"))
    loc = wh.table("location").select("location_id", "country", "city")
    return (wh.table("concentration").join(t, "time_id").join(loc, "location_id")
            .groupBy("country", "city", "hour_of_day")
            .agg(F.avg("p_2").alias("mean_p_2"), F.count(F.lit(1)).alias("n_facts")))


def country_monthly_summary(wh: Warehouse) -> DataFrame:
    """Per (country, year, month): active locations, mean temperature, mean p_2."""
    t = wh.table("time").select("time_id", "year", "month")
    loc = wh.table("location").select("location_id", "country")
    conc = wh.table("concentration").select(
        "location_id", "time_id", F.lit(None).cast("double").alias("temperature"), "p_2")
    temp = wh.table("temperature").select(
        "location_id", "time_id", "temperature", F.lit(None).cast("double").alias("p_2"))
    return (conc.unionByName(temp).join(t, "time_id").join(loc, "location_id")
            .groupBy("country", "year", "month")
            .agg(F.count_distinct("location_id").alias("n_locations"),
                 F.avg("temperature").alias("mean_temperature"),
                 F.avg("p_2").alias("mean_p_2")))


def sensor_daily_coverage(wh: Warehouse) -> DataFrame:
    """Hours with a loaded fact per sensor and UTC day, and their share of 24."""
    keys = (wh.table("concentration").select("sensor_id", "time_id")
            .unionByName(wh.table("temperature").select("sensor_id", "time_id")))
    t = wh.table("time").select("time_id", utc_date(F.col("timestamp")).alias("day"))
    return (keys.join(t, "time_id")
            .groupBy("sensor_id", "day")
            .agg(F.count_distinct("time_id").cast("int").alias("n_hours"))
            .withColumn("coverage", F.col("n_hours") / F.lit(24.0)))


def latest_reading_per_sensor(wh: Warehouse) -> DataFrame:
    """Each sensor's latest loaded hour with the measures of both fact tables there.

    The latest (time_id, location_id) per sensor is found with one aggregation
    over fact keys; the measures are then joined back on the full fact key.
    """
    conc = wh.table("concentration")
    temp = wh.table("temperature")
    keys = (conc.select("sensor_id", "time_id", "location_id")
            .unionByName(temp.select("sensor_id", "time_id", "location_id")))
    # (time_id, lowest location_id) packed into one long: a hash aggregation.
    packed = (F.col("time_id").cast("long") * F.lit(1 << 32)
              + (F.lit(0x7FFFFFFF) - F.col("location_id").cast("long")))
    latest = (keys.groupBy("sensor_id").agg(F.max(packed).alias("k"))
              .select("sensor_id",
                      F.floor(F.col("k") / F.lit(1 << 32)).cast("int").alias("time_id"),
                      (F.lit(0x7FFFFFFF) - F.pmod(F.col("k"), F.lit(1 << 32))).cast("int")
                      .alias("location_id")))
    key = ["sensor_id", "time_id", "location_id"]
    t = wh.table("time").select("time_id", "timestamp")
    # The latest keys stand on the right, where Spark can broadcast them if they are few.
    conc, temp = (fact.join(latest, key, "left_semi") for fact in (conc, temp))
    return (latest.join(conc, key, "left").join(temp, key, "left").join(t, "time_id", "left")
            .select("sensor_id", "location_id", "time_id", "timestamp", "p_1", "p_2",
                    "temperature", "humidity", "pressure"))


def colocated_spread(wh: Warehouse) -> DataFrame:
    """Per (location, hour) with particle facts from two or more sensors: p_2 spread.

    Facts are unique per (location, hour, sensor), so the row count is the
    sensor count and the aggregation needs no distinct step.
    """
    return (wh.table("concentration")
            .groupBy("location_id", "time_id")
            .agg(F.count(F.lit(1)).alias("n_sensors"),
                 F.min("p_2").alias("min_p_2"), F.max("p_2").alias("max_p_2"),
                 F.avg("p_2").alias("mean_p_2"))
            .where(F.col("n_sensors") >= 2)
            .withColumn("spread_p_2", F.col("max_p_2") - F.col("min_p_2")))


def particle_episodes(wh: Warehouse, limit: float = 15.0) -> DataFrame:
    """Unbroken stretches of hours in which a city's mean p_2 stays above ``limit``.

    Facts are averaged per city and hour first, so the window only sees one row
    per hour.  Within a run of consecutive hours, the hour's number minus its
    rank is the same; an hour at or below the limit, or without values, ends it.
    """
    loc = wh.table("location").where("city != ''").select("location_id", "country", "city")
    hours = (wh.table("concentration").where("p_2 is not null").join(loc, "location_id")
             .groupBy("country", "city", "time_id").agg(F.avg("p_2").alias("p_2"))
             .where(F.col("p_2") > limit))
    rank = F.row_number().over(Window.partitionBy("country", "city").orderBy("time_id"))
    episodes = (hours.withColumn("run", F.col("time_id") - rank)
                .groupBy("country", "city", "run")
                .agg(F.min("time_id").alias("time_id"), F.count(F.lit(1)).alias("n_hours"),
                     F.avg("p_2").alias("mean_p_2"), F.max("p_2").alias("peak_p_2")))
    start = wh.table("time").select("time_id", F.col("timestamp").alias("start"))
    return episodes.join(start, "time_id").select("country", "city", "start", "n_hours",
                                                  "mean_p_2", "peak_p_2")


def locations_within(wh: Warehouse, radius: float) -> DataFrame:
    """Pairs (location_id, near_id) at most ``radius`` km apart, each location with itself.

    Locations are points in space, dealt into cubes as wide as the radius, and
    only meet those of adjacent cubes; poles and the date line need no special care.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    loc = wh.table("location").select(
        "location_id", "latitude", "longitude",
        *[F.floor(EARTH_RADIUS_KM * value / radius).alias(axis) for axis, value in axes.items()])
    around = loc.select(F.col("location_id").alias("near_id"), F.col("latitude").alias("near_lat"),
                        F.col("longitude").alias("near_lon"), *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("near_lat"),
                            F.col("near_lon"), EARTH_RADIUS_KM)
    return (loc.join(around, list(axes)).where(distance <= radius)
            .select("location_id", "near_id"))


def sensor_vs_neighbours(wh: Warehouse, radius: float = 50.0) -> DataFrame:
    """Each sensor's mean p_2 beside that of the other sensors within ``radius`` km.

    A fact's neighbours are all facts of the hour around it less the sensor's
    own, so sums per location and hour are enough and facts aren't paired.
    """
    facts = (wh.table("concentration").where("p_2 is not null")
             .select("location_id", "time_id", "sensor_id", "p_2"))
    near = locations_within(wh, radius)

    def around(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Sum and number of the values around each location."""
        sums = (rows.groupBy("location_id", *keys)
                .agg(F.sum("p_2").alias("p_2"), F.count(F.lit(1)).alias("n")))
        return (sums.withColumnRenamed("location_id", "near_id").join(near, "near_id")
                .groupBy("location_id", *keys)
                .agg(F.sum("p_2").alias(f"{name}_p_2"), F.sum("n").alias(f"{name}_n")))

    others = F.col("all_n") - F.col("own_n")
    compared = others > 0
    return (facts.join(around(facts, ["time_id"], "all"), ["location_id", "time_id"])
            .join(around(facts, ["time_id", "sensor_id"], "own"),
                  ["location_id", "time_id", "sensor_id"])
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n_facts"), F.count_if(compared).alias("n_compared"),
                 F.avg(F.when(compared, F.col("p_2"))).alias("mean_p_2"),
                 F.avg(F.when(compared, (F.col("all_p_2") - F.col("own_p_2")) / others))
                 .alias("mean_neighbours_p_2")))


def approx_p2_quantiles_by_city(wh: Warehouse, year: int = 2024,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of p_2 per (country, city) in a year.

    percentile_approx keeps a bounded quantile summary per group, so a city
    with a very large share of the facts never needs its values in one place;
    with accuracy 10000 the rank error is at most 1/10000 of the count.
    """
    lo, hi = year_bounds(year)
    facts = (facts_in_range(wh, "concentration", lo, hi)
             .where(F.col("p_2").isNotNull()).select("location_id", "time_id", "p_2"))
    t = wh.table("time").where(F.col("year") == year).select("time_id")
    loc = wh.table("location").select("location_id", "country", "city")
    return (facts.join(t, "time_id").join(loc, "location_id")
            .groupBy("country", "city")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("p_2", [0.5, 0.9], accuracy).alias("q"))
            .select("country", "city", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def nearest_locations(wh: Warehouse, latitude: float = 51.9, longitude: float = 7.9,
                      k: int = 10) -> DataFrame:
    """The k loaded locations nearest to a point by great-circle distance.

    A top-k: each partition keeps its k best candidates before the single
    final merge, so no stage ever holds more than k rows per partition.
    """
    loc = wh.table("location")
    dist = haversine_km(F.lit(latitude), F.lit(longitude), F.col("latitude"),
                        F.col("longitude"), EARTH_RADIUS_KM)
    top = (loc.select("location_id", dist.alias("distance_km"), "city", "country")
           .orderBy("distance_km", "location_id").limit(k))
    w = Window.orderBy("distance_km", "location_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "location_id", "distance_km", "city", "country")


def ad_hoc_sql(wh: Warehouse, sql: str) -> DataFrame:
    """Run user SQL over the five tables registered as temporary views."""
    wh.register_views()
    return wh.spark.sql(sql)

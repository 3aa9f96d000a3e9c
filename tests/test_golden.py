import datetime as dt

import pytest

from airstar.plans import queries as Q
from airstar.plans.warehouse import build_warehouse
from airstar.session import work_dir

from golden import CONCENTRATION, DAY, TEMPERATURE, TIME_IDS, places, raw, zones


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(spark, raw(spark), places(spark), zones(spark),
                           work_dir(spark, "golden"))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_facts(wh):
    assert rows(wh.table("concentration")) == CONCENTRATION
    assert rows(wh.table("temperature")) == TEMPERATURE


def test_dimensions(wh):
    t = wh.table("time").collect()
    assert {r.time_id for r in t} == TIME_IDS
    assert all((r.year, r.month, r.day_of_week, r.isweekend) == (2023, 4, 5, True) for r in t)
    assert rows(wh.table("sensor")) == {(1, "SDS011", False), (2, "BME280", True),
                                        (3, "DHT22", False), (5, "SDS011", False)}
    loc = {r.location_id: r for r in wh.table("location").collect()}
    assert set(loc) == {10, 11}
    assert loc[10].city == "Frankfurt" and loc[10].zipcode is None
    assert loc[11].city == "Leverkusen" and loc[11].timezone == "Europe/Berlin"
    assert loc[10].country_code == "de" and loc[10].state == "Hessen"


def test_orphans_and_quarantine(wh):
    orphans = [tuple(r) for r in
               wh.orphans().select("fact", "location_id", "time_id", "sensor_id", "missing")
               .collect()]
    assert orphans == [("concentration", 12, 72461, 5, ["location"])]
    invalid = wh.staged("invalid_files").collect()
    assert [(r.file_name, r.reason, list(r.missing)) for r in invalid] == [
        ("2023-04-08_sds011_sensor_4.csv", "missing columns", ["lat"])]
    reasons = {(r.file_name[-5:], r.line_no, r.reason)
               for r in wh.staged("rejected_readings").collect()}
    assert reasons == {("1.csv", 4, "implausible"), ("1.csv", 5, "incomplete"),
                       ("r.csv", 3, "implausible"), ("r.csv", 4, "incomplete")}


def test_queries(wh):
    assert rows(Q.locations_by_country(wh, 2023)) == {("Germany", 1)}
    assert rows(Q.locations_by_city(wh, 2023, "Germany")) == {("Frankfurt", 1)}
    assert rows(Q.sensors_for_city(wh, 2023, "Germany", "Frankfurt", *DAY)) == {("SDS011", 10)}
    lm = [tuple(r) for r in Q.location_measurements(wh, 10, *DAY).collect()]
    assert [(a, b, t.hour) for a, b, t in lm] == [(15.0, 5.0, 0), (1000.0, 0.0, 1), (8.0, 2.0, 3)]
    cm = Q.city_measurements(wh, "Germany", "Frankfurt", *DAY).collect()
    assert [(r.p_1, r.latitude, r.longitude) for r in cm] == [
        (15.0, 50.11, 8.68), (1000.0, 50.11, 8.68), (8.0, 50.11, 8.68)]
    assert Q.city_measurements(wh, "Germany", "Leverkusen", *DAY).count() == 0
    combined = {(r.p_1, r.p_2, r.temperature, r.humidity, r.pressure,
                 r.timestamp.hour if r.timestamp else None)
                for r in Q.combined_measurements(wh, 10, *DAY).collect()}
    assert combined == {(15.0, 5.0, -3.0, 85.0, 100100.0, 0), (1000.0, 0.0, None, None, None, 1),
                        (8.0, 2.0, None, None, None, 3), (None, None, 60.0, 100.0, 80000.0, None)}
    hours = [r.timestamp.hour for r in Q.available_hours(wh).collect()]
    assert hours == [5, 4, 3, 1, 0]


def test_rerun_adds_nothing(spark, wh):
    before = {r.table_name: r.n_rows for r in wh.row_counts().collect()}
    build_warehouse(spark, raw(spark), places(spark), zones(spark), wh.root)
    after = {r.table_name: r.n_rows for r in wh.row_counts().collect()}
    assert before == after == {"sensor": 4, "time": 5, "location": 2, "concentration": 3,
                               "temperature": 3}


def test_late_copy_only_adds_missing_hours(spark, wh):
    """A later copy with an extra hour appended adds that hour only."""
    from pyspark.sql import functions as F
    late = raw(spark).where(F.col("file_name").endswith("sensor_1.csv")).select(
        F.lit(99).cast("long").alias("file_id"), "file_name", "url",
        F.lit(2).cast("long").alias("run_id"),
        F.lit(dt.datetime(2023, 4, 10)).cast("timestamp_ntz").alias("fetched_at"),
        F.concat("content", F.lit("1;SDS011;10;50.11;8.68;2023-04-08T00:30:00;900;;900\n"
                                  "1;SDS011;10;50.11;8.68;2023-04-08T07:30:00;7;;3\n"))
        .alias("content"))
    root = work_dir(spark, "golden-late")
    build_warehouse(spark, raw(spark), places(spark), zones(spark), root, batch_id=0)
    wh2 = build_warehouse(spark, late, places(spark), zones(spark), root, batch_id=1)
    got = rows(wh2.table("concentration"))
    assert got == CONCENTRATION | {(10, 72463, 1, 7.0, 3.0)}


def test_combined_measurements_can_take_weather_hour(wh):
    rows_ = Q.combined_measurements(wh, 10, *DAY, coalesce_timestamp=True).collect()
    weather_only = [r for r in rows_ if r.p_1 is None]
    assert [(r.temperature, r.timestamp.hour) for r in weather_only] == [(60.0, 4)]

"""Runs loaded together, one by one, and as a stream that stops and goes on give the same tables."""

import pytest

from pyspark.sql import functions as F

from airstar.operators.readings import header_only, invalid_files
from airstar.plans.incremental import load_in_batches
from airstar.schemas import LOAD_ORDER
from airstar.session import work_dir
from airstar.streaming.ingest import RAW_SCHEMA, ingest_stream

HEADER = "sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2\n"
SQUARE = [[{"lon": x, "lat": y} for x, y in [(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 9.0), (0.0, 0.0)]]]
PLACES = "place_id long, city string, state string, country string, country_code string, zipcode string, rings array<array<struct<lon:double,lat:double>>>"


def line(sensor, location, hour, p1, lat=1.0):
    return f"{sensor};SDS011;{location};{lat};1.0;2024-01-05T{hour:02}:10:00;{p1};{p1}\n"


@pytest.fixture(scope="module")
def inputs(spark):
    """Made-up downloads of five runs: late readings, repeats, and a location that only run 3 can place."""
    files = [(1, "2024-01-05_a.csv", line(1, 10, 1, 5) + line(1, 10, 2, 6)),
             (1, "2024-01-05_b.csv", line(2, 20, 1, 7, lat=50.0)),             # outside every place
             (2, "2024-01-05_a.csv", line(1, 10, 1, 9) + line(1, 10, 3, 8)),   # a later copy adds hour 3 only
             (2, "2024-01-05_c.csv", line(2, 20, 2, 7, lat=50.0)),
             (3, "2024-01-05_b.csv", line(2, 20, 4, 3) + line(2, 20, 1, 4)),   # now inside; hour 1 is free
             (3, "2024-01-05_0.csv", line(1, 10, 3, 99)),
             (4, "2024-01-05_bad.csv", "no header"),
             (5, "2024-01-05_c.csv", line(2, 20, 2, 1) + line(3, 20, 2, 1))]
    rows = [(i, name, f"https://example.org/{name}", run, None, HEADER * ("bad" not in name) + text)
            for i, (run, name, text) in enumerate(files)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    places = spark.createDataFrame([(1, "Town", "S", "C", "c", None, SQUARE)], PLACES)
    zones = spark.createDataFrame([("Zone", SQUARE)], "timezone string, rings array<array<struct<lon:double,lat:double>>>")
    return raw, places, zones


def tables(wh):
    return {name: sorted(map(repr, wh.table(name).collect())) for name in LOAD_ORDER}


@pytest.fixture(scope="module")
def one_by_one(spark, inputs):
    raw, places, zones = inputs
    return tables(load_in_batches(spark, [raw.where(f"run_id = {run}") for run in range(1, 6)], places, zones, work_dir(spark, "runs")))


def test_first_run_supplies_each_key(one_by_one):
    """Location 20 is stored by run 3, so its earlier readings are lost, except what later runs bring again."""
    assert one_by_one["concentration"] == sorted(
        f"Row(location_id={place}, time_id={3291 * 24 + hour}, sensor_id={sensor}, p_1={p}, p_2={p})"
        for place, hour, sensor, p in [(10, 1, 1, 5.0), (10, 2, 1, 6.0), (10, 3, 1, 8.0), (20, 4, 2, 3.0), (20, 1, 2, 4.0), (20, 2, 2, 1.0), (20, 2, 3, 1.0)])


def test_stopped_and_restarted_stream(spark, inputs, one_by_one):
    raw, places, zones = inputs
    root = work_dir(spark, "runs")
    for runs, per_batch in (((1, 2, 3), 2), ((4, 5), 1)):
        for run in runs:
            raw.where(f"run_id = {run}").coalesce(1).write.mode("append").parquet(f"{root}/drop")
        wh = ingest_stream(spark, f"{root}/drop", places, zones, f"{root}/warehouse", f"{root}/checkpoint", per_batch)
    assert tables(wh) == one_by_one


def test_headers_alone_tell_invalid_files(spark):
    """Made-up files with every kind of line end around their header."""
    texts = [None, "", "\n\r\n", "a;b", "a;b\r", "a;b\r\r\n1;2\n", "\r\n\n" + HEADER + "1\n", HEADER.strip() + "\r\r\n", HEADER.strip() + "\r", "\r\r\nx"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_name string, content string").withColumn("run_id", F.lit(1))
    found, whole = (sorted(map(repr, invalid_files(x).collect())) for x in (files.withColumn("content", header_only(F.col("content"))), files))
    assert found == whole and len(found) > 5

"""Odd values in raw lines and stored tables must neither stop a job nor change other rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airstar.functions.parsing import parse_double, parse_int, parse_timestamp, strict_date
from airstar.operators.geo import assign_timezone, reverse_geocode
from airstar.plans import queries as Q
from airstar.plans.crawl import validated_range
from airstar.plans.warehouse import build_warehouse, materialized_warehouse
from airstar.session import work_dir
from airstar.sources.staged import read_csv, write_csv
from airstar.sources.tables import fingerprint

from golden import RAW_SCHEMA, places, raw, zones

# Made up for the test: every odd line stands next to a good one.
ODD_FILE = "\n".join([
    "sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2",
    "7;SDS011;20;50.11;86800000000;2023-04-08T05:00:00;3;1",
    "7;SDS011;-30;50.11;8.68;2023-04-08T05:10:00;4;2",
    "7;SDS011;10;50.11;8.68;2023-04-08T04:00:00\r\r",
    "7;SDS011;10;1e999;8.68;2023-04-08T04:00:00;5;2",
    "7;SDS011;10;50.11;8.68;2023-04-08T04:00:00;6;2\r",
])


@pytest.mark.parametrize("text", ["12\n", "12\r", "2024-01-05\n", "2024-01-05T10:00:00\r", "2024-01-05Txx:00:00", " 1", "", None])
def test_parsers_take_no_line_ends(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    row = df.select(*[f(F.col("x")).alias(f.__name__) for f in (parse_int, parse_double, parse_timestamp, strict_date)]).first()
    assert list(row) == [None] * 4


def test_far_off_coordinates_are_in_no_place(spark):
    rows = [(1, 50.11, 86800000000.0), (2, 50.11, 8.68), (3, float("nan"), 8.68), (4, 1e300, float("inf"))]
    coords = spark.createDataFrame(rows, "location_id int, latitude double, longitude double")
    assert [r.location_id for r in reverse_geocode(coords, places(spark)).collect()] == [2]
    assert assign_timezone(coords, zones(spark)).where("timezone is not null").count() == 1


def test_warehouse_loads_next_to_odd_lines(spark):
    more = spark.createDataFrame([(99, "2023-04-08_sds011_sensor_7.csv", "https://archive.example.net/2023/2023-04-08/"
                                   "2023-04-08_sds011_sensor_7.csv", 1, dt.datetime(2023, 4, 9), ODD_FILE)], RAW_SCHEMA)
    wh = build_warehouse(spark, raw(spark).unionByName(more), places(spark), zones(spark), work_dir(spark, "odd"))
    found = {r.sensor_id: r for r in Q.latest_reading_per_sensor(wh).collect()}
    assert found[7].location_id == -30 and found[7].p_1 == 4
    assert found[1].p_1 == 8


def test_new_files_at_any_depth_change_the_fingerprint(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/a=1/b=2")
    for name in ("x", "y"):
        before = fingerprint(spark, [folder])
        with open(f"{folder}/a=1/b=2/{name}", "w") as file:
            file.write(name)
        assert fingerprint(spark, [folder]) != before


def test_only_finished_builds_are_used(spark):
    root = work_dir(spark, "shared")
    build = lambda: materialized_warehouse(spark, raw(spark), places(spark), zones(spark), root)
    spark.range(1).write.parquet(f"{root}/00-interrupted/concentration")
    first = build()
    assert first.table("concentration").count() > 0 and build().root == first.root


def test_staged_text_comes_back_unchanged(spark):
    texts = ["", None, "\\N", "\\", "\\\\N", " both ", 'a "b", c', "two\nlines", "tab\t", "é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, name string")
    path = work_dir(spark, "staged")
    write_csv(rows, path)
    assert sorted(map(tuple, read_csv(spark, path, rows.schema).collect())) == list(enumerate(texts))


def test_small_counts_are_exact(spark):
    groups = spark.range(2000 * 19).selectExpr("id % 2000 as g", "cast(id as int) as x").groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("x", F.lit(14))).alias("n"))
    assert groups.where("n != 19").count() == 0


def test_reversed_range_holds_no_day():
    low, high = validated_range("2024-01-05", "2024-01-01")
    assert low > high

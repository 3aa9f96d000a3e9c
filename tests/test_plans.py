"""Physical plan checks: one shuffle to land, hash aggregation over readings,
partition pruning for time ranges, and no Python on the executors."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from airstar.operators.dimensions import location_coordinates, sensor_dimension
from airstar.operators.readings import _lines, hourly_means, read_sensor_csv
from airstar.plans import queries as Q
from airstar.plans.warehouse import build_warehouse
from airstar.session import work_dir
from airstar.sources.landing import land_raw_files

from golden import DAY, places, raw, zones


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(spark, raw(spark), places(spark), zones(spark),
                           work_dir(spark, "plans"))


def test_landing_moves_text_through_one_shuffle(spark):
    text = plan(land_raw_files(raw(spark)))
    assert text.count("Exchange") == 1
    assert "SortAggregate" not in text


def test_heavy_passes_use_hash_aggregation(wh):
    readings = wh.staged("readings")
    for df in (sensor_dimension(readings), location_coordinates(readings)):
        text = plan(df)
        scan_side = text[text.rindex("HashAggregate"):]
        assert "Scan parquet" in scan_side or "FileScan" in scan_side
    assert "SortAggregate" not in plan(hourly_means(readings.where("reason IS NULL")))


def test_time_ranges_prune_fact_partitions(wh):
    text = plan(Q.location_measurements(wh, 10, *DAY))
    assert "PartitionFilters: [isnotnull(day_id" in text
    assert "day_id" in text and ">= 3019" in text


def test_no_python_on_executors(spark, wh):
    frames = [read_sensor_csv(land_raw_files(raw(spark))), Q.locations_by_country(wh, 2023),
              Q.combined_measurements(wh, 10, *DAY), Q.latest_reading_per_sensor(wh)]
    for df in frames:
        text = plan(df)
        for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
            assert op not in text


@pytest.mark.parametrize("files_per_slice, stored", [(10, 2), (3, 5)])
def test_days_are_stored_in_as_many_files_as_they_need(spark, files_per_slice, stored):
    from airstar.sources.landing import write_landed
    rows = [(i, f"2024-01-0{1 + i % 10 // 9}_{i}.csv", "u", 1, None, "text") for i in range(10)]
    path = work_dir(spark, "landed")
    landed = land_raw_files(spark.createDataFrame(rows, "file_id long, file_name string, url string, run_id long, fetched_at timestamp_ntz, content string"),
                            files_per_slice)
    write_landed(landed, path)
    back = spark.read.parquet(path)
    assert back.count() == 10 and 2 <= len(back.inputFiles()) <= stored


def test_generated_loop_over_the_lines_stays_short(spark):
    adaptive, buf = spark.conf.get("spark.sql.adaptive.enabled"), io.StringIO()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # code is shown for final plans only
    try:
        with contextlib.redirect_stdout(buf):
            read_sensor_csv(spark.createDataFrame([], "file_name string, content string"), with_reason=True).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue())]
    assert sizes and max(sizes) < 4000


def test_only_texts_with_a_cr_are_searched_for_the_line_pattern(spark):
    texts = ["h\na\n\nb", "h\r\na\r\r\n\r\nb\r", "", None, "h\ra\n"]
    df = spark.createDataFrame([(x,) for x in texts], "content string").select(_lines(F.col("content")).alias("lines"))
    assert [r.lines for r in df.collect()] == [["h", "a", "b"], ["h", "a\r", "b"], [], [], ["h\ra"]]
    text = plan(df)
    assert re.search(r"CASE WHEN Contains\(.*? THEN split\(.*? ELSE split\(", text, re.S)

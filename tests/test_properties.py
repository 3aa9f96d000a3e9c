"""Properties: column order is irrelevant, keys are unique, no loaded fact is an orphan."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstar.operators.readings import read_sensor_csv

from golden import FILES, RAW_SCHEMA

BASE = "2023-04-08_bme280_sensor_2_indoor.csv"


def permuted(text: str, order: list[int]) -> str:
    lines = text.replace("\r\n", "\n").strip("\n").split("\n")
    rows = [line.split(";") for line in lines]
    return "\n".join(";".join(r[i] for i in order) for r in rows) + "\n"


def parsed(spark, content: str):
    df = spark.createDataFrame(
        [(1, BASE, "https://archive.example.net/2023/2023-04-08/" + BASE, 1,
          dt.datetime(2023, 4, 9), content)], RAW_SCHEMA)
    return sorted(tuple(r) for r in read_sensor_csv(df, with_reason=True)
                  .drop("file_name").collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order=st.permutations(list(range(9))))
def test_column_order_is_irrelevant(spark, order):
    original = parsed(spark, permuted(FILES[BASE], list(range(9))))
    assert parsed(spark, permuted(FILES[BASE], list(order))) == original


def test_fact_keys_unique_and_loaded_facts_have_dimensions(spark, sf0001):
    from airstar import jobs
    wh = jobs.warehouse_for(spark, sf0001)
    for fact in ("concentration", "temperature"):
        t = wh.table(fact)
        keys = ["location_id", "time_id", "sensor_id"]
        assert t.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
        for dim, key in (("sensor", "sensor_id"), ("location", "location_id"),
                         ("time", "time_id")):
            assert t.join(wh.table(dim), key, "left_anti").count() == 0
    for dim, key in (("sensor", "sensor_id"), ("location", "location_id"), ("time", "time_id")):
        assert wh.table(dim).groupBy(key).count().where(F.col("count") > 1).count() == 0

"""Episodes, neighbours and the reset, on a small warehouse with known results.

All readings are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from airstar.plans import queries as Q
from airstar.plans.warehouse import create_star_schema, reset_star_schema
from airstar.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from airstar.session import work_dir
from airstar.streaming.folder_status import merge_url_updates

# location_id: latitude, longitude, city.  1 and 2 are 11 km apart, across the date line; 3 is far away.
PLACES = {1: (0.0, 179.95, "Aa"), 2: (0.0, -179.95, "Aa"), 3: (40.0, 10.0, "Bb"), 4: (40.0, 10.0, "")}
# location_id, time_id, sensor_id, p_2
FACTS = [(1, 23, 1, 20.0), (2, 23, 2, 30.0), (1, 24, 1, 16.0), (1, 25, 1, 15.0), (1, 26, 1, 40.0),
         (1, 27, 1, None), (1, 28, 1, 17.0), (2, 28, 1, 19.0), (3, 23, 3, 50.0), (4, 23, 4, 60.0), (3, 24, 3, 1.0)]


@pytest.fixture()
def wh(spark):
    wh = create_star_schema(spark, work_dir(spark, "city-air"))

    def fill(name, rows, columns):
        given = spark.createDataFrame(rows, columns)
        full = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in WAREHOUSE_SCHEMAS[name]])
        if name == "concentration":
            full = full.withColumn("day_id", F.floor(F.col("time_id") / 24).cast("int"))
            full.write.mode("append").partitionBy("day_id").parquet(wh.path(name))
        else:
            full.write.mode("append").parquet(wh.path(name))

    fill("location", [(k, *v, "Xx") for k, v in PLACES.items()],
         "location_id int, latitude double, longitude double, city string, country string")
    fill("time", [(t,) for t in range(20, 30)], "time_id int")
    fill("concentration", FACTS, "location_id int, time_id int, sensor_id int, p_2 double")
    return wh


def test_episodes(wh):
    found = sorted((r.city, r.n_hours, r.mean_p_2, r.peak_p_2) for r in Q.particle_episodes(wh).collect())
    assert found == [("Aa", 1, 18.0, 18.0), ("Aa", 1, 40.0, 40.0), ("Aa", 2, 20.5, 25.0), ("Bb", 1, 50.0, 50.0)]


def test_neighbours_equal_brute_force(wh):
    def km(a, b):
        (p, x), (q, y) = [[math.radians(v) for v in PLACES[i][:2]] for i in (a, b)]
        inner = math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(x - y)
        return 6371.0088 * math.acos(min(1.0, inner))

    facts, expected = [f for f in FACTS if f[3] is not None], {}
    for sensor in {f[2] for f in facts}:
        own = [f for f in facts if f[2] == sensor]
        around = [[g[3] for g in facts if g[1] == f[1] and g[2] != sensor and km(f[0], g[0]) <= 50] for f in own]
        pairs = [(f[3], sum(x) / len(x)) for f, x in zip(own, around) if x]
        means = [sum(x) / len(x) for x in zip(*pairs)] or [None, None]
        expected[sensor] = (len(own), len(pairs), *means)
    found = {r.sensor_id: tuple(r)[1:] for r in Q.sensor_vs_neighbours(wh).collect()}
    assert found.keys() == expected.keys()
    for sensor, row in expected.items():
        assert found[sensor] == pytest.approx(row), sensor


def test_reset_empties_all_tables(wh):
    rows = reset_star_schema(wh).collect()
    assert {(r.table_name, r.column_name, r.position, r.is_key) for r in rows} == {
        (name, f.name, i, f.name in WAREHOUSE_KEYS[name]) for name, schema in WAREHOUSE_SCHEMAS.items()
        for i, f in enumerate(schema, 1)}
    assert {r.table_name: r.n_dropped for r in rows} == {
        "location": 4, "time": 10, "sensor": 0, "concentration": len(FACTS), "temperature": 0}
    assert {r.n_rows for r in rows} == {0}
    assert wh.table("concentration").count() == 0


def test_new_unsettled_url_makes_folder_incomplete(spark):
    root = work_dir(spark, "folder-status")
    for epoch, row in enumerate([("f", "a", True, 1), ("f", "b", False, 2)]):
        merge_url_updates(spark, spark.createDataFrame([row], "folder string, url string, settled boolean, last_run long"),
                          root, epoch)
    status = spark.read.parquet(f"{root}/status").first()
    assert (status.n_urls, status.n_failed, status.complete, status.last_run) == (2, 1, False, 2)

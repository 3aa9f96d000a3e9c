"""Jobs without a single SQL statement: sketches, incremental merges, replay, exports."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from airstar import jobs
from airstar.plans.warehouse_sql import PIPELINE_CTES

from oracle import compare, duck


def test_approx_locations_within_five_percent(spark, sf001):
    exact = {r.country: r.n_locations for r in jobs.locations_by_country(spark, sf001).collect()}
    approx = {r.country: r.n_locations
              for r in jobs.approx_locations_by_country(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.05 * n if n >= 20 else approx[country] == n


def test_approx_quantiles_rank_error(spark, sf001):
    wh = jobs.warehouse_for(spark, sf001)
    values = (wh.table("concentration").join(wh.table("location"), "location_id")
              .join(wh.table("time").where("year = 2024"), "time_id")
              .where(F.col("p_2").isNotNull())
              .groupBy("country", "city").agg(F.sort_array(F.collect_list("p_2")).alias("v")))
    truth = {(r.country, r.city): r.v for r in values.collect()}
    got = jobs.approx_p2_quantiles_by_city(spark, sf001).collect()
    assert {(r.country, r.city) for r in got} == set(truth)
    for r in got:
        v = truth[(r.country, r.city)]
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in v
            below = sum(1 for x in v if x <= est)
            assert math.floor((q - 0.01) * len(v)) <= below <= math.ceil((q + 0.01) * len(v))


def _pipeline(path, where):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.dirname(path)
    con.execute(f"CREATE VIEW raw_files AS SELECT * FROM read_parquet('{path}') WHERE {where}")
    for t in ("place_boundaries", "timezone_boundaries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_incremental_merge_keeps_stored_rows(spark, sf001):
    path = os.path.join(sf001, "raw_files.parquet")
    target, batch = _pipeline(path, "run_id <= 40"), _pipeline(path, "run_id > 40")

    def q(con, sql):
        return con.execute(f"WITH {PIPELINE_CTES} {sql}").fetchall()

    sensors = {r[0]: r for r in q(target, "SELECT * FROM sensor_table")}
    for r in q(batch, "SELECT * FROM sensor_table"):
        sensors.setdefault(r[0], r)
    locations = {r[0] for r in q(target, "SELECT location_id FROM location_table")} | {
        r[0] for r in q(batch, "SELECT location_id FROM location_table")}
    hours = {r[0] for r in q(target, "SELECT time_id FROM time_table")} | {
        r[0] for r in q(batch, "SELECT time_id FROM time_table")}
    facts = {r[:3]: r for r in q(target, "SELECT * FROM concentration_table")}
    for r in q(batch, "SELECT * FROM conc_facts"):
        if r[0] in locations and r[1] in hours and r[2] in sensors:
            facts.setdefault(r[:3], r)
    got_sensors = {tuple(r) for r in jobs.merge_sensor_dimension(spark, sf001).collect()}
    assert got_sensors == set(sensors.values())
    got_facts = {tuple(r) for r in jobs.insert_new_facts(spark, sf001).collect()}
    assert got_facts == set(facts.values())


def test_replay_adds_nothing(spark, sf0001):
    rows = jobs.replay_processed(spark, sf0001).collect()
    assert [r.table_name for r in rows] == ["sensor", "time", "location", "concentration",
                                            "temperature"]
    assert all(r.n_inserted == 0 for r in rows) and sum(r.n_rows for r in rows) > 0


def test_export_names_are_stable_and_counts_match(spark, sf0001):
    first = {r.fact_table: r for r in jobs.export_facts_csv(spark, sf0001).collect()}
    again = {r.fact_table: r for r in jobs.export_facts_csv(spark, sf0001).collect()}
    wh = jobs.warehouse_for(spark, sf0001)
    for fact in ("concentration", "temperature"):
        assert first[fact].batch_name == again[fact].batch_name
        assert len(first[fact].batch_name) == 64
        assert first[fact].n_rows == wh.table(fact).count()


def test_jdbc_publish_twice_equals_warehouse(spark, sf0001):
    got = {r.table_name: r.n_rows for r in jobs.publish_jdbc(spark, sf0001).collect()}
    want = {r.table_name: r.n_rows for r in jobs.warehouse_for(spark, sf0001).row_counts()
            .collect()}
    assert got == want


@pytest.mark.parametrize("name", ["staged_csv_round_trip"])
def test_round_trip_equals_location_dimension(spark, sf0001, name):
    from airstar.plans.warehouse_sql import LOCATION_DIMENSION_SQL
    assert compare(getattr(jobs, name)(spark, sf0001), duck(sf0001),
                   LOCATION_DIMENSION_SQL) is None

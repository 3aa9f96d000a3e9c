"""Schema creation, CSV staging and exports keep every value and key."""

import pytest

from airstar.plans.warehouse import build_warehouse, create_star_schema
from airstar.schemas import LOAD_ORDER, WAREHOUSE_SCHEMAS
from airstar.session import work_dir
from airstar.sources import staged as S

from golden import places, raw, zones


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(spark, raw(spark), places(spark), zones(spark),
                           work_dir(spark, "staging-golden"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_create_star_schema_is_empty_and_typed(spark):
    wh = create_star_schema(spark, work_dir(spark, "schema"))
    for name in LOAD_ORDER:
        t = wh.table(name)
        assert t.count() == 0 and t.schema == WAREHOUSE_SCHEMAS[name]
    assert spark.sql("SELECT count(*) FROM concentration").first()[0] == 0


def test_csv_round_trip_keeps_nulls_blanks_and_commas(spark, wh):
    folder = work_dir(spark, "csv")
    # A made-up location whose names carry a comma, an umlaut and an empty city.
    extra = spark.createDataFrame(
        [(77, 1.0, 2.0, "", "Veloria", "Brenn, Altstadt Süd", None, None, None)],
        WAREHOUSE_SCHEMAS["location"])
    tables = {n: wh.table(n) for n in LOAD_ORDER}
    tables["location"] = tables["location"].unionByName(extra)
    for name, df in tables.items():
        S.write_csv(df, f"{folder}/{name}")
        back = S.read_csv(spark, f"{folder}/{name}", WAREHOUSE_SCHEMAS[name])
        assert rows(back) == rows(df), name
    loc = {r.location_id: r for r in S.read_csv(spark, f"{folder}/location",
                                                WAREHOUSE_SCHEMAS["location"]).collect()}
    assert loc[77].city == "" and loc[77].zipcode is None


def test_staged_reader_binds_by_name(spark):
    folder = work_dir(spark, "byname")
    schema = WAREHOUSE_SCHEMAS["concentration"]
    a = spark.createDataFrame([(1, 2, 3, 4.5)], "sensor_id int, time_id int, location_id int, "
                                                "p_1 double")
    b = spark.createDataFrame([(9.5, 7, 8, 6, 1.5)], "p_2 double, location_id int, "
                                                     "time_id int, sensor_id int, p_1 double")
    S.write_csv(a.coalesce(1), f"{folder}/x")
    b.coalesce(1).write.mode("append").options(**S.CSV_OPTIONS).csv(f"{folder}/x")
    got = sorted(tuple(r) for r in S.read_staged(spark, f"{folder}/x", schema).collect())
    assert got == [(3, 2, 1, 4.5, None), (7, 8, 6, 1.5, 9.5)]


def test_append_new_keys_skips_staged(spark, wh):
    path = work_dir(spark, "dims") + "/sensor"
    sensors = wh.table("sensor")
    for _ in range(2):
        S.append_new_keys(spark, sensors, path, ["sensor_id"], WAREHOUSE_SCHEMAS["sensor"])
    assert S.read_csv(spark, path, WAREHOUSE_SCHEMAS["sensor"]).count() == sensors.count()


def test_export_name_depends_on_rows_only(spark, wh):
    facts = wh.table("temperature")
    assert S.bag_digest(facts) == S.bag_digest(facts.orderBy("sensor_id", "time_id"))
    assert S.bag_digest(facts) != S.bag_digest(facts.limit(2))
    # NULL and '' must give different names.
    a = spark.createDataFrame([("x", None)], "a string, b string")
    b = spark.createDataFrame([("x", "")], "a string, b string")
    assert S.bag_digest(a) != S.bag_digest(b)


def test_drop_replaces_loaded_tables(spark, wh):
    assert wh.table("concentration").count() > 0
    create_star_schema(spark, wh.root, drop=True)
    assert all(wh.table(name).count() == 0 for name in LOAD_ORDER)


def test_discard_manifests_removes_processed_folders(spark):
    from airstar.plans.crawl import discard_manifests, read_manifest, write_manifest
    # Made-up manifest rows for two folders; one of them becomes processed.
    manifest = spark.createDataFrame(
        [("a/", "https://archive.example.net/a/1.csv", "1.csv", False),
         ("b/", "https://archive.example.net/b/2.csv", "2.csv", False)],
        "folder string, url string, file_name string, gz boolean")
    ledger = spark.createDataFrame([("a/", True), ("b/", False)], "folder string, processed boolean")
    path = work_dir(spark, "manifest") + "/m"
    write_manifest(manifest, path)
    discard_manifests(spark, path, ledger)
    assert [r.folder for r in read_manifest(spark, path).collect()] == ["b/"]

"""Downloading from a mirror and loading what came; all pages and files are made up for the test."""

import contextlib
import gzip
import io

from airstar.plans.crawl import ingest_archive
from airstar.plans.loading import touched_days
from airstar.plans.warehouse import Warehouse
from airstar.session import work_dir
from airstar.sources.fetch import fetch_from_mirror

from golden import places, zones

ROOT = "https://archive.example.net/"
MIRROR = "url string, answers array<struct<status:int,error:string>>, body binary"


def mirror(spark, rows):
    return spark.createDataFrame(
        [(url, None if statuses is None else [None if s == "none" else (s, None) for s in statuses], body)
         for url, statuses, body in rows], MIRROR)


def test_each_url_gets_the_result_its_answers_call_for(spark):
    text = "a;b\r\n1;ü\n"
    rows = [("plain", [200], text.encode()), ("late", [503, None, "none", 429, 200], b""),
            ("never", [500] * 5 + [200], b"x"), ("down", [None], b"x"), ("gone", [503, 404], None),
            ("silent", [], b"x"), ("unknown", None, b"x"), ("bodiless", [200], None), ("latin", [200], b"\xfc"),
            ("ok.gz", [200], gzip.compress(text.encode())), ("cut.gz", [200], gzip.compress(b"abcdef" * 50)[:-9]),
            ("plain.gz", [200], b"a;b"), ("empty.gz", [200], b"")]
    manifest = spark.createDataFrame([(r[0],) for r in rows] + [("absent",), ("plain",)], "url string")
    got = fetch_from_mirror(manifest, mirror(spark, rows), work_dir(spark, "mirror")).collect()
    assert len(got) == 14
    assert {r.url: (r.status, r.attempts, r.content) for r in got} == {
        "plain": (200, 1, text), "late": (200, 5, ""), "never": (500, 5, None), "down": (None, 5, None),
        "gone": (404, 2, None), "silent": (404, 1, None), "unknown": (404, 1, None), "absent": (404, 1, None),
        "bodiless": (200, 1, None), "latin": (200, 1, None), "ok.gz": (200, 1, text), "cut.gz": (200, 1, None),
        "plain.gz": (200, 1, None), "empty.gz": (200, 1, None)}


def sensor_file(day, p1, hour="10"):
    return ("sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2\n"
            f"7;SDS011;3;0.5;0.5;{day}T{hour}:00:00;{p1};2\n").encode()


def test_crawl_loads_what_came_and_keeps_failed_folders_pending(spark):
    days = ["2024-01-05", "2024-01-06"]
    names = [f"{d}_sds011_sensor_7.csv" for d in days]
    html = "".join(f'<a href="{d}/">{d}/</a>' for d in days)
    pages = spark.createDataFrame(
        [(ROOT, 200, html)] + [(f"{ROOT}{d}/", 200, f'<a href="{n}">{n}</a>') for d, n in zip(days, names)],
        "page_url string, http_status int, html string")
    ledger = spark.createDataFrame([], "folder string, processed boolean")
    square = places(spark).limit(0).unionByName(spark.createDataFrame(
        [(1, "Town", "State", "Land", None, None, [[(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 9.0), (0.0, 0.0)]])],
        "place_id long, city string, state string, country string, country_code string, zipcode string, "
        "rings array<array<struct<lon:double,lat:double>>>"), allowMissingColumns=True)
    wh = Warehouse(spark, work_dir(spark, "crawl"))

    def crawl(ledger, second):
        rows = [(f"{ROOT}{days[0]}/{names[0]}", [200], sensor_file(days[0], 1)),
                (f"{ROOT}{days[1]}/{names[1]}", second, sensor_file(days[1], 5))]
        after = ingest_archive(wh, pages, ledger, lambda m, path: fetch_from_mirror(m, mirror(spark, rows), path),
                               square, zones(spark), "2024-01-01", "2024-01-31", work_dir(spark, "crawl-run"))
        return after, sorted(r.p_1 for r in wh.table("concentration").collect())

    after, facts = crawl(ledger, [503])
    assert facts == [1.0]
    assert {r.folder: r.processed for r in after.collect()} == {"2024-01-05/": True, "2024-01-06/": False}
    after, facts = crawl(after, [200])
    assert facts == [1.0, 5.0]
    assert all(r.processed for r in after.collect())


def test_loading_reads_only_the_days_of_the_batch(spark):
    path = work_dir(spark, "days")
    spark.range(100).selectExpr("id", "cast(id % 20 as int) day_id").write.partitionBy("day_id").parquet(path)
    batch = spark.createDataFrame([(1,), (19,), (19,)], "day_id int")
    rows = touched_days(spark.read.parquet(path), batch)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        rows.explain()
    assert {r.day_id for r in rows.collect()} == {1, 19}
    assert "PartitionFilters: [day_id" in text.getvalue() and "IN (1,19)" in text.getvalue().replace("IN (19,1)", "IN (1,19)")

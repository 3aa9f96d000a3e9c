"""Unit tests of scalar helpers, polygon joins, link extraction and fetch retries."""

import datetime as dt

from pyspark.sql import functions as F

from airstar.functions.parsing import parse_double, parse_int, parse_timestamp, strict_date
from airstar.functions.timekeys import calendar_fields, time_id
from airstar.operators.archive import discover_folders, listing_links
from airstar.operators.geo import reverse_geocode
from airstar.sources.fetch import RetryPolicy, fetch_one

from golden import PLACE_SCHEMA, box


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_number_parsers(spark):
    cases = {"12": 12, "+7": 7, "-3": -3, "": None, "1.5": None, "9999999999": None,
             " 4": None}
    for text, want in cases.items():
        assert one(spark, parse_int(F.col("v")), text) == want, text
    doubles = {"1.5": 1.5, "-60": -60.0, "1e3": 1000.0, ".5": 0.5, "nan": None,
               "inf": None, "unavailable": None, "": None, "1d": None}
    for text, want in doubles.items():
        assert one(spark, parse_double(F.col("v")), text) == want, text


def test_timestamp_parser(spark):
    utc = dt.timezone.utc
    cases = {
        "2024-01-05T10:00:00": dt.datetime(2024, 1, 5, 10, tzinfo=utc),
        "2024-01-05 10:00:00": dt.datetime(2024, 1, 5, 10, tzinfo=utc),
        "2024-01-05T10:00:00Z": dt.datetime(2024, 1, 5, 10, tzinfo=utc),
        "2024-01-05T10:00:00+01:00": dt.datetime(2024, 1, 5, 9, tzinfo=utc),
        "2024-01-05T24:10:00": None, "2024-02-30T01:00:00": None, "": None,
        "2024-02-29T23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=utc),
    }
    for text, want in cases.items():
        got = one(spark, parse_timestamp(F.col("v")), text)
        if want is None:
            assert got is None, text
        else:
            assert got.replace(tzinfo=utc) == want, text


def test_strict_date(spark):
    assert one(spark, strict_date(F.col("v")), "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ("2024-02-30", " 2024-03-01", "2024/02/01", None):
        assert one(spark, strict_date(F.col("v")), bad) is None


def test_hour_keys_and_calendar(spark):
    def tid(text):
        return one(spark, time_id(parse_timestamp(F.col("v"))), text)
    assert tid("2023-04-08T00:00:00") == 72456
    assert tid("2014-12-31T23:30:00") == -1
    cal = calendar_fields(parse_timestamp(F.col("v")))
    row = spark.createDataFrame([("2024-03-02T12:00:00",)], "v string").select(
        *[c.alias(k) for k, c in cal.items()]).first()
    assert (row.year, row.month, row.day_of_week, row.isweekend) == (2024, 3, 5, True)


def test_polygons_concave_hole_overlap(spark):
    # An L-shaped city, a city with a hole holding an enclave, and an overlap
    # with a larger rural polygon; all made up for the test.
    l_shape = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4), (0, 0)]
    places = spark.createDataFrame([
        (1, "", "S", "C", "cc", None, [box(-10.0, -10.0, 20.0, 20.0)]),
        (2, "L-town", "S", "C", "cc", "1", [[(float(x), float(y)) for x, y in l_shape]]),
        (3, "Ring", "S", "C", "cc", "2", [box(10.0, 10.0, 14.0, 14.0),
                                          box(11.0, 11.0, 13.0, 13.0)]),
        (4, "Enclave", "S", "C", "cc", "3", [box(11.0, 11.0, 13.0, 13.0)]),
    ], PLACE_SCHEMA)
    coords = spark.createDataFrame([
        (1, 0.5, 0.5), (2, 3.0, 3.0), (3, 10.5, 10.5), (4, 12.0, 12.0), (5, 50.0, 50.0),
        (6, 3.5, 0.5)], "location_id int, latitude double, longitude double")
    got = {r.location_id: r.city for r in reverse_geocode(coords, places).collect()}
    assert got == {1: "L-town", 2: "", 3: "Ring", 4: "Enclave", 6: "L-town"}


def test_links_and_folders(spark):
    # A made-up directory index with junk, a year link and a truncated anchor.
    html = ('<a href="?C=N;O=D">Name</a><a href="../">Parent</a><a href="2021/">2021/</a>'
            '<a href="2024-01-05/">x</a><a href="2024-02-30/">x</a><a href="latest.txt">t</a>'
            '<a href="2024-01-05/">again</a><a href="2024-01-0')
    year = '<a href="2021-06-01/">d</a><a href="../">p</a>'
    pages = spark.createDataFrame([
        ("https://archive.example.net/", 200, html),
        ("https://archive.example.net/2021/", 200, year),
        ("https://archive.example.net/2022/", 503, None),
    ], "page_url string, http_status int, html string")
    kinds = {(r.href, r.kind, r.n_copies) for r in listing_links(pages).collect()}
    assert listing_links(pages).count() == 8
    assert ("2024-01-05/", "folder", 1) in kinds and ("2021/", "year", 1) in kinds
    assert ("latest.txt", "other", 1) in kinds
    folders = {(r.folder, r.folder_date) for r in discover_folders(pages).collect()}
    assert folders == {("2024-01-05/", dt.date(2024, 1, 5)), ("2024-02-30/", None),
                       ("2021/2021-06-01/", dt.date(2021, 6, 1))}


def test_fetch_retries_with_backoff():
    calls, waits = [], []
    replies = {"a": [OSError("reset"), (503, b""), (200, b"x;y\n")], "b": [(404, b"")],
               "c": [(500, b"")] * 5}

    def transport(url, timeout):
        calls.append((url, timeout))
        reply = replies[url].pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    policy = RetryPolicy(max_attempts=5, base_delay=10, timeout=60, timeout_step=30)
    a = fetch_one("a", policy, transport, waits.append)
    assert (a["status"], a["attempts"], a["content"]) == (200, 3, "x;y\n")
    assert waits == [10, 20] and [t for u, t in calls if u == "a"] == [60, 90, 120]
    b = fetch_one("b", policy, transport, waits.append)
    assert (b["status"], b["attempts"]) == (404, 1)
    c = fetch_one("c", policy, transport, waits.append)
    assert (c["status"], c["attempts"], c["content"]) == (500, 5, None)

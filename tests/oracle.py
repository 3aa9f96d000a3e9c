"""Compare a Spark result with DuckDB reference SQL over the same input tables."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["raw_files", "fetch_log", "listing_pages", "folder_ledger", "run_requests",
          "place_boundaries", "timezone_boundaries"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(df, con, sql, ordered=False):
    """Return a short description of the difference, or None when equal."""
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    if ordered:
        a, b = [tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in want]
        return None if a == b else f"order/values differ: {a[:3]} vs {b[:3]}"
    a, b = bag(got), bag(want)
    if a == b:
        return None
    extra, missing = a - b, b - a
    return (f"spark {len(got)} rows, reference {len(want)}; only spark: "
            f"{list(extra.items())[:2]}; only reference: {list(missing.items())[:2]}")

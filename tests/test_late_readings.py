"""late_readings_report against the reference pipeline run on each copy alone."""

import os

import duckdb

from airstar import jobs
from airstar.plans.warehouse_sql import PIPELINE_CTES

ORDER = "run_id, fetched_at, file_id"


def copies_view(con, path, pick):
    con.execute(f"""CREATE VIEW raw_files AS SELECT * EXCLUDE (rk, n) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY {pick}) AS rk,
               count(*) OVER (PARTITION BY file_name) AS n
        FROM read_parquet('{path}')) WHERE rk = 1 AND n >= 2""")


def per_copy(path, pick):
    con = duckdb.connect()
    copies_view(con, path, pick)
    lines = dict(con.execute(f"WITH {PIPELINE_CTES} SELECT file_name, n_data_lines "
                             "FROM checked").fetchall())
    hours = con.execute(f"WITH {PIPELINE_CTES} SELECT DISTINCT file_name, time_id "
                        "FROM hourly").fetchall()
    meta = dict((r[0], r[1:]) for r in con.execute(
        "SELECT file_name, run_id, content FROM raw_files").fetchall())
    return lines, set(hours), meta


def test_late_readings_match_reference(spark, sf001):
    path = os.path.join(sf001, "raw_files.parquet")
    first = per_copy(path, ", ".join(f"{c} ASC" for c in ORDER.split(", ")))
    last = per_copy(path, ", ".join(f"{c} DESC" for c in ORDER.split(", ")))
    want = set()
    for name, (run_l, content_l) in last[2].items():
        run_f, content_f = first[2][name]
        new = {t for f, t in last[1] if f == name} - {t for f, t in first[1] if f == name}
        fl, ll = first[0][name], last[0][name]
        want.add((name, run_f, run_l, fl, ll, ll - fl, len(new), content_f == content_l))
    got = {tuple(r) for r in jobs.late_readings_report(spark, sf001).collect()}
    assert got == want and len(got) > 0

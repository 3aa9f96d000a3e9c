"""Every job with reference SQL returns the same bag of rows as DuckDB on that SQL,
on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from airstar import jobs
from airstar.operators import archive_sql
from airstar.plans import warehouse_sql

from oracle import compare, duck

REFERENCE = {**archive_sql.QUERIES, **warehouse_sql.QUERIES}
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert compare(df, con, REFERENCE[name], ordered=(name == "available_hours")) is None

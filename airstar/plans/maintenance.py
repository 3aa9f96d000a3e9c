"""Keeping an incrementally loaded warehouse current and compact.

Runs only ever add rows.  These jobs find the facts that later downloads have made
outdated, replace those of a range of days, and merge the small files that many runs
leave behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions.timekeys import hour_key_of
from airstar.operators.facts import FACT_KEYS
from airstar.plans.loading import ROWS_PER_FILE, day_rows, insert_if_absent, write_days
from airstar.plans.warehouse import Warehouse
from airstar.schemas import DIMENSIONS, FACTS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from airstar.sources.tables import list_names

TOLERANCE = 1e-9   # relative difference up to which two means count as equal


def _differs(a: Column, b: Column) -> Column:
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def stale_facts(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Particle facts that only one of two tables has, or whose values differ.

    Values that are null on both sides are equal.  A side without the key shows nulls.
    """
    sides = [t.select(*FACT_KEYS, F.col("p_1").alias(f"{name}_p_1"), F.col("p_2").alias(f"{name}_p_2"), F.lit(True).alias(f"in_{name}"))
             for name, t in (("stored", stored), ("current", current))]
    both = sides[0].join(sides[1], FACT_KEYS, "full")
    changed = (F.col("in_stored").isNull() | F.col("in_current").isNull()
               | _differs(F.col("stored_p_1"), F.col("current_p_1")) | _differs(F.col("stored_p_2"), F.col("current_p_2")))
    return both.where(changed).drop("in_stored", "in_current")


def _day_number(day: dt.date) -> int:
    return hour_key_of(dt.datetime(day.year, day.month, day.day)) // 24


def reload_days(wh: Warehouse, fresh: Warehouse, start: dt.date, end: dt.date) -> None:
    """Replace the facts of the days from ``start`` to ``end`` by those of a freshly built warehouse.

    Dimension rows that the new facts need are added first; stored ones never change.  Only the
    files of these days are rewritten, so a reload may be repeated.
    """
    in_range = F.col("day_id").between(_day_number(start), _day_number(end))
    new = {name: fresh.table(name, with_day=True).where(in_range) for name in FACTS}
    for name in DIMENSIONS:
        key = WAREHOUSE_KEYS[name]
        needed = new["concentration"].select(*key).unionByName(new["temperature"].select(*key))
        insert_if_absent(wh.spark, fresh.table(name).join(needed, key, "left_semi"), wh.path(name), key, schema=WAREHOUSE_SCHEMAS[name])
    for name, rows in new.items():
        n_rows = day_rows(rows)
        write_days(rows, FACT_KEYS, wh.path(name), n_rows, mode="overwrite")
        for day in day_rows(wh.table(name, with_day=True).where(in_range)).keys() - n_rows.keys():
            rows.limit(0).drop("day_id").write.mode("overwrite").parquet(f"{wh.path(name)}/day_id={day}")


def _data_files(wh: Warehouse, name: str, day: int) -> int:
    return sum(not x.startswith(("_", ".")) for x in list_names(wh.spark, f"{wh.path(name)}/day_id={day}"))


def _numbered(rows: DataFrame, n_rows: dict[int, int], max_rows: int) -> DataFrame:
    """Rows with the ``file`` of their day that each belongs to, ``max_rows`` to a file.

    Rows are numbered in hash groups of about ``max_rows``, whose sizes are then added up.
    """
    groups = F.create_map(*[F.lit(x) for day, n in n_rows.items() for x in (day, -(-n // max_rows))])
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*FACT_KEYS), groups[F.col("day_id")]))
    order = Window.partitionBy("day_id").orderBy("part")
    before = (rows.groupBy("day_id", "part").count()
              .select("day_id", "part", (F.sum("count").over(order) - F.col("count")).alias("before")))
    number = F.row_number().over(Window.partitionBy("day_id", "part").orderBy(*FACT_KEYS)) - 1
    return (rows.withColumn("number", number).join(before, ["day_id", "part"])
            .withColumn("file", F.floor((F.col("before") + F.col("number")) / max_rows)).drop("part", "number", "before"))


def _bag(rows: DataFrame) -> DataFrame:
    """Per day: the number of rows and a sum of their hashes."""
    return rows.groupBy("day_id").agg(F.count("*").alias("n_rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum"))


def compact_facts(wh: Warehouse, work: str, max_rows: int = ROWS_PER_FILE) -> DataFrame:
    """Store each day of both fact tables in as few files as ``max_rows`` allows; no row changes.

    Returns ``table_name``, ``day``, ``n_rows`` and ``n_files``.  Days that are compact already are left
    alone.  The others are first copied below ``work`` and checked there, so their rows exist twice until
    the new files are in place.
    """
    spark, report = wh.spark, []
    for name in FACTS:
        stored = wh.table(name, with_day=True)
        n_rows = day_rows(stored)
        loose = {day: n for day, n in n_rows.items() if _data_files(wh, name, day) != -(-n // max_rows)}
        if loose:
            rows = stored.where(F.col("day_id").isin(list(loose)))
            _numbered(rows, loose, max_rows).write.parquet(f"{work}/{name}")
            copied = spark.read.parquet(f"{work}/{name}")
            if not _bag(rows).exceptAll(_bag(copied.select(*rows.columns))).isEmpty():
                raise RuntimeError(f"the copy of {name} differs from the stored rows")
            (copied.repartition("day_id", "file").drop("file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("maxRecordsPerFile", max_rows).partitionBy("day_id").parquet(wh.path(name)))
        report += [(name, dt.date(2015, 1, 1) + dt.timedelta(days=day), n, _data_files(wh, name, day)) for day, n in n_rows.items()]
    return spark.createDataFrame(report, "table_name string, day date, n_rows long, n_files long")

"""The batch job: raw downloads to a loaded star schema.

Layout of a warehouse folder::

    landed/batch_id=<b>/     one copy per raw file of the batch, partitioned by day
    staging/batch_id=<b>/    per batch: invalid_files and rejected_readings (the
                             quarantine), parsed readings with their reason,
                             hourly means, first sensor and coordinate lines,
                             candidate facts before key checks
    orphans/batch_id=<b>/    facts whose sensor, location or hour is missing
    tables/<table>/          sensor, time, location, concentration, temperature

Dimensions are written before facts, and every load is insert-if-absent, so
re-running the job (or replaying files) over a loaded folder adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.operators.dimensions import (location_coordinates, location_dimension,
                                          sensor_dimension, time_dimension)
from airstar.operators.facts import (concentration_facts, loadable_facts, orphan_facts,
                                     temperature_facts)
from airstar.operators.readings import hourly_means, invalid_files, read_sensor_csv
from airstar.plans.loading import insert_if_absent
from airstar.schemas import (CONCENTRATION, FACTS, LOAD_ORDER, TEMPERATURE,
                             WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS)
from airstar.sources.landing import land_raw_files, write_landed
from airstar.sources.tables import list_names, path_exists, write_marker

ORPHAN_SCHEMA = T.StructType([
    T.StructField("fact", T.StringType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
])


@dataclass
class Warehouse:
    """A warehouse folder and typed access to its tables."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def table(self, name: str, with_day: bool = False) -> DataFrame:
        """A warehouse table with its fixed schema (facts optionally with day_id)."""
        schema = WAREHOUSE_SCHEMAS[name]
        if name in FACTS:
            schema = T.StructType(schema.fields + [T.StructField("day_id", T.IntegerType())])
        if not self.exists(name):
            df = self.spark.createDataFrame([], schema)
        else:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        if name in FACTS and not with_day:
            df = df.drop("day_id")
        return df

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOAD_ORDER}

    def register_views(self, prefix: str = "") -> None:
        """Expose the five tables to Spark SQL under their names."""
        for name in LOAD_ORDER:
            self.table(name).createOrReplaceTempView(prefix + name)

    def stage_dir(self, batch_id: int = 0) -> str:
        return f"{self.root}/staging/batch_id={batch_id}"

    def landed_dir(self, batch_id: int = 0) -> str:
        return f"{self.root}/landed/batch_id={batch_id}"

    def next_batch_id(self) -> int:
        """One more than the highest batch that was ever staged here."""
        used = [int(n.split("=", 1)[1]) for n in list_names(self.spark, f"{self.root}/staging")
                if n.startswith("batch_id=")]
        return max(used, default=-1) + 1

    def staged(self, name: str, batch_id: int | None = 0) -> DataFrame:
        """A staged intermediate of one batch, or of all batches with ``batch_id=None``."""
        if batch_id is None:
            return self.spark.read.parquet(f"{self.root}/staging/*/{name}")
        return self.spark.read.parquet(f"{self.stage_dir(batch_id)}/{name}")

    def orphans(self) -> DataFrame:
        p = f"{self.root}/orphans"
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], ORPHAN_SCHEMA)
        return self.spark.read.parquet(p)

    def landed(self, batch_id: int = 0) -> DataFrame:
        return self.spark.read.parquet(self.landed_dir(batch_id))

    def row_counts(self) -> DataFrame:
        """(table_name, n_rows) for the five tables, computed by Spark."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(n).alias("table_name"), "n_rows") for n in LOAD_ORDER]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_together(*steps: Callable[[], None]) -> None:
    """Submit independent Spark jobs from several driver threads and wait for all.

    The jobs share the executors; small jobs overlap their scheduling latency
    instead of queueing one behind the other.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def stage_readings(spark: SparkSession, landed: DataFrame, stage: str) -> None:
    """Parse once into a staged readings table; derive the four per-line outputs from it.

    Parsing and classification run in one projection and are written as
    Parquet, so every later filter on ``reason`` is pushed into the Parquet
    scan instead of re-running the parsers, and a lost executor never forces
    a re-parse of more than its own files.
    """
    read_sensor_csv(landed, with_reason=True).write.mode("overwrite").parquet(
        f"{stage}/readings")
    readings = spark.read.parquet(f"{stage}/readings")
    clean = readings.where(F.col("reason").isNull())
    run_together(
        lambda: (readings.where(F.col("reason").isNotNull())
                 .select("file_name", "line_no", "reason")
                 .write.mode("overwrite").parquet(f"{stage}/rejected_readings")),
        lambda: hourly_means(clean).write.mode("overwrite").parquet(f"{stage}/hourly"),
        lambda: sensor_dimension(readings).write.mode("overwrite").parquet(f"{stage}/sensors"),
        lambda: (location_coordinates(readings).write.mode("overwrite")
                 .parquet(f"{stage}/coordinates")))


def load_batch(wh: Warehouse, sensors: DataFrame, hours: DataFrame, locations: DataFrame,
               conc: DataFrame, temp: DataFrame, batch_id: int = 0) -> None:
    """Dimensions first, then facts whose three keys are stored; orphans aside."""
    spark = wh.spark

    def load_dimension(name: str, batch: DataFrame) -> Callable[[], None]:
        return lambda: insert_if_absent(
            spark, batch.select(*WAREHOUSE_SCHEMAS[name].fieldNames()), wh.path(name),
            WAREHOUSE_KEYS[name], schema=WAREHOUSE_SCHEMAS[name])

    # The three dimensions are independent of each other ...
    run_together(load_dimension("sensor", sensors), load_dimension("time", hours),
                 load_dimension("location", locations))
    # ... and every fact step starts only after all of them are stored.
    dims = [wh.table("sensor"), wh.table("location"), wh.table("time")]
    orphans = orphan_facts("concentration", conc, *dims).unionByName(
        orphan_facts("temperature", temp, *dims))

    def load_fact(name: str, batch: DataFrame, schema) -> Callable[[], None]:
        return lambda: insert_if_absent(
            spark, loadable_facts(batch, *dims).select(*schema.fieldNames()), wh.path(name),
            WAREHOUSE_KEYS[name], partition_by="day_id", schema=schema)

    run_together(
        lambda: orphans.write.mode("overwrite").parquet(
            f"{wh.root}/orphans/batch_id={batch_id}"),
        load_fact("concentration", conc, CONCENTRATION),
        load_fact("temperature", temp, TEMPERATURE))


def ingest_landed(wh: Warehouse, landed: DataFrame, places: DataFrame, zones: DataFrame,
                  batch_id: int = 0) -> None:
    """Validate, parse, clean, average and load one batch of landed files.

    Every intermediate is written below ``staging/<batch_id>`` and read back,
    which cuts the lineage: a lost executor recomputes at most one step.
    """
    stage = wh.stage_dir(batch_id)
    run_together(
        lambda: invalid_files(landed).write.mode("overwrite").parquet(f"{stage}/invalid_files"),
        lambda: stage_readings(wh.spark, landed, stage))
    hourly = wh.staged("hourly", batch_id)
    run_together(
        lambda: concentration_facts(hourly).write.mode("overwrite").parquet(
            f"{stage}/concentration_facts"),
        lambda: temperature_facts(hourly).write.mode("overwrite").parquet(
            f"{stage}/temperature_facts"))
    coords = wh.staged("coordinates", batch_id)
    if wh.exists("location"):
        # Stored locations always win, so only new ones need the spatial join.
        coords = coords.join(wh.table("location").select("location_id"), "location_id",
                             "left_anti")
    locations = location_dimension(coords, places, zones)
    load_batch(wh, wh.staged("sensors", batch_id), time_dimension(hourly), locations,
               wh.staged("concentration_facts", batch_id),
               wh.staged("temperature_facts", batch_id), batch_id)


def build_warehouse(spark: SparkSession, raw: DataFrame, places: DataFrame,
                    zones: DataFrame, root: str, batch_id: int = 0) -> Warehouse:
    """Land, validate, parse, clean, average, and load the five tables under ``root``.

    Running it again over the same input adds no row to any table.
    """
    wh = Warehouse(spark, root)
    landed_path = wh.landed_dir(batch_id)
    write_landed(land_raw_files(raw), landed_path)
    ingest_landed(wh, spark.read.parquet(landed_path), places, zones, batch_id)
    return wh


def materialized_warehouse(spark: SparkSession, raw: DataFrame, places: DataFrame,
                           zones: DataFrame, root: str) -> Warehouse:
    """A finished warehouse below ``root``, built first unless there is one.

    Every build has a folder of its own and gets a ``_BUILT`` marker once all five
    tables are loaded.  So an interrupted build is never used, and two builds at
    the same time don't meet; both are complete, and later callers take the first
    by name.
    """
    built = [x for x in sorted(list_names(spark, root)) if path_exists(spark, f"{root}/{x}/_BUILT")]
    if not built:
        built = [uuid.uuid4().hex]
        build_warehouse(spark, raw, places, zones, f"{root}/{built[0]}")
        write_marker(spark, f"{root}/{built[0]}/_BUILT")
    return Warehouse(spark, f"{root}/{built[0]}")


__all__ = ["Warehouse", "build_warehouse", "ingest_landed", "materialized_warehouse",
           "load_batch", "stage_readings"]


def create_star_schema(spark: SparkSession, root: str, drop: bool = False) -> Warehouse:
    """Create the five tables empty with their fixed schemas (facts partitioned by day).

    Existing tables are kept unless ``drop`` is set, in which case they are
    replaced by empty ones.  Returns the warehouse with its views registered.
    """
    wh = Warehouse(spark, root)
    for name in LOAD_ORDER:
        if wh.exists(name) and not drop:
            continue
        empty = spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if name in FACTS:
            empty = empty.withColumn("day_id", F.lit(None).cast("int"))
            writer = (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
                      .partitionBy("day_id"))
        writer.parquet(wh.path(name))
    wh.register_views()
    return wh


def reset_star_schema(wh: Warehouse) -> DataFrame:
    """Replace the five tables by empty ones and describe what stands there now.

    A missing table is created and counts as one without rows.  Everything else
    below the warehouse's folder stays as it is.
    """
    dropped = {r["table_name"]: r["n_rows"] for r in wh.row_counts().collect()}
    create_star_schema(wh.spark, wh.root, drop=True)
    columns = wh.spark.createDataFrame(
        [(name, field.name, position, field.dataType.simpleString(),
          field.name in WAREHOUSE_KEYS[name], dropped[name])
         for name in LOAD_ORDER for position, field in enumerate(wh.table(name).schema, 1)],
        "table_name string, column_name string, position int, data_type string, "
        "is_key boolean, n_dropped bigint")
    return columns.join(wh.row_counts(), "table_name")

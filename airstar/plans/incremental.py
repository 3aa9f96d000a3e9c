"""Loading later batches into an existing warehouse, and replaying old files.

A batch is any set of raw downloads (a run, a range of runs, a replay of
everything retained).  It is landed, parsed and averaged on its own, then
merged insert-if-absent: stored dimension rows and facts always win, so a
late copy of a file only adds hours that were missing and a replay adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.operators.dimensions import sensor_dimension
from airstar.operators.readings import read_sensor_csv
from airstar.plans.loading import insert_if_absent, read_stored
from airstar.plans.warehouse import Warehouse, build_warehouse
from airstar.schemas import LOAD_ORDER, SENSOR
from airstar.sources.landing import land_raw_files

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("n_before", T.LongType())])


def load_in_batches(spark: SparkSession, batches: list[DataFrame], places: DataFrame,
                    zones: DataFrame, root: str) -> Warehouse:
    """Load raw batches one after the other into the warehouse at ``root``."""
    wh = Warehouse(spark, root)
    for batch_id, raw in enumerate(batches):
        build_warehouse(spark, raw, places, zones, root, batch_id=batch_id)
    return wh


def split_by_run(raw: DataFrame, last_run_of_target: int) -> list[DataFrame]:
    """Raw rows up to a run (the stored target) and after it (the new batch)."""
    return [raw.where(F.col("run_id") <= last_run_of_target),
            raw.where(F.col("run_id") > last_run_of_target)]


def merge_sensors(spark: SparkSession, batches: list[DataFrame], path: str) -> DataFrame:
    """The sensor table at ``path`` after adding each raw batch's new sensors; stored ones stay."""
    for raw in batches:
        insert_if_absent(spark, sensor_dimension(read_sensor_csv(land_raw_files(raw))), path, ["sensor_id"],
                         schema=SENSOR)
    return read_stored(spark, path, SENSOR)


def replay(wh: Warehouse, raw: DataFrame, places: DataFrame, zones: DataFrame) -> DataFrame:
    """Reload all retained files with fresh progress state; report rows added.

    The replay lands and stages under a new batch id, so nothing of the
    earlier run's progress is reused; the loads are insert-if-absent, so the
    stored tables must come out unchanged.
    """
    spark = wh.spark
    before = spark.createDataFrame(
        [(r["table_name"], r["n_rows"]) for r in wh.row_counts().collect()], COUNT_SCHEMA)
    build_warehouse(spark, raw, places, zones, wh.root, batch_id=wh.next_batch_id())
    after = wh.row_counts()
    return (after.join(before, "table_name")
            .select("table_name", (F.col("n_rows") - F.col("n_before")).alias("n_inserted"),
                    "n_rows")
            .orderBy(F.array_position(F.array(*[F.lit(n) for n in LOAD_ORDER]),
                                      F.col("table_name"))))

"""Loading the warehouse by way of staged CSV files.

Each batch of downloads is transformed on its own and staged below one folder: the
dimensions as rows that no earlier batch has staged, the facts with only the measures
that their raw files have, so the headers of fact files differ.  Loading reads nothing
but these files, and loading them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.operators.dimensions import location_coordinates, location_dimension, sensor_dimension, time_dimension
from airstar.operators.facts import FACT_KEYS, concentration_facts, loadable_facts, temperature_facts
from airstar.operators.readings import hourly_means, read_sensor_csv
from airstar.plans.loading import insert_if_absent
from airstar.plans.warehouse import Warehouse
from airstar.schemas import DIMENSIONS, FACTS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from airstar.sources.landing import land_raw_files
from airstar.sources.staged import append_new_keys, read_staged, write_csv
from airstar.sources.tables import list_names

FACT_COLUMNS = {"concentration": {"P1": "p_1", "P2": "p_2"},
                "temperature": {x: x for x in ("temperature", "humidity", "pressure")}}


def stage_batch(spark: SparkSession, raw: DataFrame, places: DataFrame, zones: DataFrame, work: str, staged: str,
                batch_id: int) -> None:
    """Transform one batch of downloads and stage its tables below ``staged``."""
    read_sensor_csv(land_raw_files(raw), with_reason=True).write.parquet(f"{work}/readings")
    readings = spark.read.parquet(f"{work}/readings")
    hourly_means(readings.where("reason is null"), keep=("measures",)).write.parquet(f"{work}/hourly")
    hourly = spark.read.parquet(f"{work}/hourly")
    dimensions = {"sensor": sensor_dimension(readings), "time": time_dimension(hourly),
                  "location": location_dimension(location_coordinates(readings), places, zones)}
    for name, rows in dimensions.items():
        append_new_keys(spark, rows, f"{staged}/{name}", WAREHOUSE_KEYS[name], WAREHOUSE_SCHEMAS[name])
    for name, facts in (("concentration", concentration_facts), ("temperature", temperature_facts)):
        facts(hourly, keep=("measures",)).write.parquet(f"{work}/{name}")
        rows, columns = spark.read.parquet(f"{work}/{name}"), FACT_COLUMNS[name]
        for measures in [r["measures"] for r in rows.select("measures").distinct().collect()]:  # at most 32 sets
            own = [columns[m] for m in measures if m in columns]
            same = F.col("measures") == F.array(*[F.lit(m) for m in measures])
            write_csv(rows.where(same).select(*FACT_KEYS, *own), f"{staged}/{name}/batch_id={batch_id}/{'-'.join(measures)}")


def load_staged(wh: Warehouse, staged: str) -> None:
    """Load all staged files: the dimensions first, then the facts batch by batch."""
    def insert(name: str, rows: DataFrame, **options) -> None:
        insert_if_absent(wh.spark, rows, wh.path(name), WAREHOUSE_KEYS[name], schema=WAREHOUSE_SCHEMAS[name], **options)

    for name in DIMENSIONS:
        insert(name, read_staged(wh.spark, f"{staged}/{name}", WAREHOUSE_SCHEMAS[name]))
    dimensions = [wh.table(x) for x in ("sensor", "location", "time")]
    for name in FACTS:
        for batch in sorted(list_names(wh.spark, f"{staged}/{name}"), key=lambda x: int(x.split("=")[1])):
            rows = read_staged(wh.spark, f"{staged}/{name}/{batch}", WAREHOUSE_SCHEMAS[name])
            insert(name, loadable_facts(rows, *dimensions), partition_by="day_id")

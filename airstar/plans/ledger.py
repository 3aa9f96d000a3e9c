"""The folder ledger as a log of events, so that several runs may write it at the same time.

A run never rewrites the ledger.  It adds events, each batch in a folder of its own, and a
folder's state follows from all its events: it is in the ledger once any run has added it,
and processed once any run has said so.  So neither the order of the runs nor their overlap
matters, and no run undoes what another wrote.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.operators.archive import folders_in_range

EVENTS = "folder string, processed boolean"
RUNS_AT_ONCE = 4


def add_events(events: DataFrame, ledger: str) -> None:
    """Append events, whoever else is writing."""
    events.select("folder", "processed").write.parquet(f"{ledger}/events-{uuid.uuid4().hex}")


def ledger_state(spark: SparkSession, ledger: str) -> DataFrame:
    """Every folder of the ledger and whether it is processed."""
    events = spark.read.schema(EVENTS).option("recursiveFileLookup", "true").parquet(ledger)
    return events.groupBy("folder").agg(F.coalesce(F.bool_or("processed"), F.lit(False)).alias("processed"))


def carry_out(spark: SparkSession, ledger: str, wanted: DataFrame, completion: DataFrame) -> None:
    """One run: add the wanted folders that the ledger lacks, then mark all complete ones.

    Marks are decided after the run's own folders were added.  If two runs add a folder at the
    same time, both see it then, so it can't be missed.
    """
    new = wanted.select("folder").distinct().join(ledger_state(spark, ledger), "folder", "left_anti")
    add_events(new.withColumn("processed", F.lit(False)), ledger)
    complete = completion.where("complete").select("folder")
    waiting = ledger_state(spark, ledger).where("not processed").join(complete, "folder", "left_semi")
    add_events(waiting.withColumn("processed", F.lit(True)), ledger)


def work_off_requests(spark: SparkSession, requests: DataFrame, folders: DataFrame, completion: DataFrame,
                      ledger: str) -> DataFrame:
    """Carry out every valid run request on one ledger, several at a time.

    ``requests`` are checked ones and ``folders`` the discovered ones.  Returns the ledger with the
    ``requests`` whose range holds each folder, in ascending order.
    """
    wanted = folders_in_range(folders, requests)
    runs = [r["request_id"] for r in requests.where("valid").select("request_id").collect()]
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        for run in [pool.submit(carry_out, spark, ledger, wanted.where(F.col("request_id") == r), completion) for r in runs]:
            run.result()
    by_folder = wanted.groupBy("folder").agg(F.array_sort(F.collect_set("request_id")).alias("requests"))
    return (ledger_state(spark, ledger).join(by_folder, "folder", "left")
            .withColumn("requests", F.coalesce("requests", F.array().cast("array<bigint>"))))

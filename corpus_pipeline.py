"""From raw documents to training sequences, in five stages.

Each stage reads what its predecessor kept from Parquet, so a lost executor costs
one stage's unfinished tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.llm.decontamination import find_benchmark_items
from airstar.llm.jaccard_join import link_near_duplicates
from airstar.llm.packing import pack_documents
from airstar.llm.personal_data import redact
from airstar.llm.quality_rules import judge_quality
from airstar.llm.tokens import vocabulary
from airstar.session import work_dir
from airstar.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those without a ``doc_id`` go."""
    judged = judge_quality(docs, read_table(spark, sf_dir, "labels"), work_dir(spark, "pipeline-quality"))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates."""
    linked = link_near_duplicates(docs, work_dir(spark, "pipeline-near-duplicates"))
    first = linked.where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs, work_dir(spark, "pipeline-personal-data"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages one after the other, applied to ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

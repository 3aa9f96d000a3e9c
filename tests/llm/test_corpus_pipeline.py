import os

import corpus_pipeline
from airstar.sources.tables import read_table


def test_each_stage_takes_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = os.path.join(corpus_pipeline.work_dir(spark, "test-pipeline"), name.replace(" ", "-"))
        stage(spark, docs, sf0001).write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.where("text like '%@%.example.com%'").count() == 0
    assert corpus_pipeline.packed(spark, docs, sf0001).select("doc_id").distinct().count() == counts[4]

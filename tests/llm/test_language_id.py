import os

from pyspark.sql import functions as F

from airstar.llm.language_id import document_languages, identify_languages


def test_accuracy_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang", "text")
    found = document_languages(spark, sf001).where("held_out").join(labels, "doc_id")
    right, total, close = found.where(F.length("text") > 100).select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*"), F.min("score")).first()
    assert total > 200 and right > 0.99 and 0 <= close <= 1


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score int"
    rows = [(i, x, lang, 7) for i, (x, lang) in enumerate([
        ("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("el perro y la gata", "es"), ("12 !", "en"), ("", None),
        (None, "fr"), ("le chien et la chatte", None), ("a", "xx")] * 6)] + [(None, "the dog", "en", 1)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == len(rows)
    assert {found[i].lang_pred for i in (3, 4, 5)} == {"und"} and found[5].score == 0
    assert found[0].lang_pred == "en" and found[1].lang_pred == "de" and found[2].lang_pred == "es"
    unlabelled = spark.createDataFrame([(1, "some text", None, 1)], schema)
    assert identify_languages(unlabelled).first()["lang_pred"] == "und"
    assert identify_languages(unlabelled.limit(0)).count() == 0

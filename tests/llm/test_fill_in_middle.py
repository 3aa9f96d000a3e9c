import hashlib
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from airstar.llm.fill_in_middle import CodePoints, fill_in_middle, middle_examples, original_text

ODD = ["", None, "a", "é", "日本語", "🙂🙃", "a<P>b", "<S>", "x<M", "<<P", ">", "S>M>P>" * 5, "\0\n\r\t ", "é" * 9]


def expected(doc_id, text):
    """The rule, applied to Python's own code points."""
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_texts():
    rng = random.Random(3)
    letters = "ab é日🙂\n<PSM>"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(400)]


def test_outputs_follow_the_rule_and_give_the_text_back(documents):
    rows = list(enumerate(made_texts())) + [(None, "no id"), (5, "an id that came before"), (5, "an id that came before")]
    found = fill_in_middle(documents(rows)).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    wanted = [(i, *expected(i, x), x or "") for i, x in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_very_long_text(documents):
    text = "Zeile é 日本 🙂\n" * 200_000
    row = fill_in_middle(documents([(1, text), (2, "short")]), reordered=100).where("doc_id = 1").first()
    assert (row.n, row.form) == (len(text), expected(1, text)[1])
    assert row.output == expected(1, text)[-1]


def test_code_points_are_counted_and_found_at_every_offset():
    text = "".join(made_texts()[14:80])
    data = text.encode()
    points, starts = CodePoints(np.frombuffer(data, np.uint8)), np.cumsum([0] + [len(c.encode()) for c in text])
    assert points.count(starts).tolist() == list(range(len(text) + 1))
    assert points.end(np.arange(len(text) + 1)).tolist() == starts.tolist()


@pytest.mark.parametrize("schema", ["doc_id long, text string", "doc_id int, text string, n int, form string, output string"])
def test_empty_table_and_clashing_columns(spark, schema):
    assert fill_in_middle(spark.createDataFrame([], schema)).columns[:3] == ["doc_id", "n", "form"]
    assert fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    if "output" in schema:
        row = fill_in_middle(spark.createDataFrame([(7, "some text", 1, "x", "y")], schema)).first()
        assert tuple(row) == (7, *expected(7, "some text"))


def test_job_covers_all_documents(spark, sf0001):
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = middle_examples(spark, sf0001).collect()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert len(found) == len(given)
    for r in found:
        *head, output = expected(r.doc_id, given[r.doc_id])
        assert tuple(r) == (r.doc_id, *head, digest(output), digest(given[r.doc_id] or ""))

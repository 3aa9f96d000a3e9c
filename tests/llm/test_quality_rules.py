import random
import re

import pytest
from pyspark.sql import functions as F

from airstar.llm.quality_rules import allowed_rejections, judge_quality, measured
from airstar.llm.texts import WORD
from airstar.session import work_dir


def plain_measures(text):
    words = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, x in enumerate(phrases) if phrases.count(x) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))


def test_measures_equal_a_plain_count(documents):
    rng = random.Random(8)
    parts = ["a", "the", "été", "x#", "|", "\n", "\n\n", " ", "of of", "\x0b", "\x1c", "no break"]
    texts = ["", None, "\n", "a b c a b c", "one two"] + [" ".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(60)]
    rows = measured(documents(texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain_measures(x) for i, x in enumerate(texts)}


def test_binomial_bound(spark):
    def chance(n, k, p):
        term, total = (1 - p) ** n, 0
        for i in range(k + 1):
            total += term
            term *= (n - i) / (i + 1) * p / (1 - p)
        return total

    rows = spark.createDataFrame([(n,) for n in (0, 10, 200, 1000, 5000)], "n long")
    for n, k in rows.select("n", allowed_rejections("n", 0.02, F.lit(0.01))).collect():
        assert k < 0 or chance(n, k, 0.02) <= 0.01
        assert chance(n, k + 1, 0.02) > 0.01


@pytest.fixture
def judged(spark):
    def run(rows, labels):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, cutoffs int, stratum string")
        labels = spark.createDataFrame(labels, "doc_id long, quality int, scores string")
        return {r.doc_id: r for r in judge_quality(docs, labels, work_dir(spark, "test-quality"), 0.02, 0.05).collect()}
    return run


def test_learned_cutoffs_reject_poor_documents_only(judged):
    plain = " ".join(f"word{i}" for i in range(60))
    poor = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, poor if i % 5 == 0 else plain, "en", 1, "x") for i in range(1500)] + [(9000, poor, "fr", 1, "x"), (9001, None, None, 1, "")]
    found = judged(rows, [(i, int(i % 5 > 0), "") for i in range(1400)])
    assert all(found[i].kept == (i % 5 > 0) for i in range(1500))
    assert not found[9000].kept  # no label of its own, so the cutoffs of all strata hold
    assert not found[9001].kept and found[9001].base_failed


def test_few_labels_still_give_cutoffs(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    poor = " ".join(f"word{i}###" for i in range(60))
    # 400 labelled good documents prove the wider limit alone; 40 need the other strata.
    rows = [(i, poor if i % 5 == 0 else plain, "en" if i < 500 else "de") for i in range(550)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(550)], "doc_id long, quality int")
    found = judge_quality(docs, labels, work_dir(spark, "test-quality")).collect()
    assert all(r.kept == (r.doc_id % 5 > 0) for r in found)


def test_no_labels_and_no_documents(judged):
    text = "### " * 20 + " ".join(map(str, range(60)))
    assert judged([(1, text, "en", 1, "x"), (2, "short", None, 1, "x")], [])[1].kept
    assert judged([], []) == {}


@pytest.mark.parametrize("labelled", [0, 2, 30])
def test_few_labels_never_turn_a_languages_good_documents_away(spark, labelled):
    """A made-up language whose good documents all have many symbols, next to one where only poor ones do."""
    plain = " ".join(f"word{i}" for i in range(60))
    poor = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, poor if i % 5 == 0 else plain, "en") for i in range(1500)] + [(2000 + i, poor, "xx") for i in range(30)]
    labels = [(i, int(i % 5 > 0)) for i in range(1500)] + [(2000 + i, 1) for i in range(labelled)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                          spark.createDataFrame(labels, "doc_id long, quality int"), work_dir(spark, "test-quality")).collect()
    assert all(r.kept == (r.doc_id % 5 > 0) for r in found if r.doc_id < 2000)
    assert {r.kept for r in found if r.doc_id >= 2000} == {labelled > 0}

"""Quality rules whose cutoffs keep a promise about good documents.

Each rule rejects documents with too much of something: symbols, repeated lines,
repeated wording.  Its cutoffs come from labelled documents, one for each stratum:
the strictest one under which the share of good documents rejected wrongly stays
below a limit.  An exact binomial bound vouches for that, with the allowed error
divided among all rules and strata.  Strata with few labels are held to a wider
limit.  Those with too few even for that, or with none, take the cutoffs of all strata
together, so the promise holds for all of them together only; but the few labels they
have can raise such a cutoff.  Where no labels vouch for anything, the rule rejects nothing.

Everything here is built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.session import work_dir
from airstar.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 50        # per cent of all words
PHRASE = 3                # words that make up a repeated phrase

FALSE_REJECTIONS = 0.005  # share of good documents that one rule may reject in a stratum
WIDER = 0.02              # the same where labels are too few to prove that
ERROR = 0.05              # probability that any of these promises fails

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: str, phrase: int = PHRASE) -> Column:
    """How many words stand in phrases that the text has at least twice.

    Phrases are sorted by their hash, so equal ones meet as neighbours.
    """
    def places(keys: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(keys, F.lit(1), F.greatest(F.size(keys) - (phrase - 1), F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, *[F.get(keys, i + k) for k in range(1, phrase)]).alias("key"),
                                  i.alias("at"))))

    def repeated(pairs: Column) -> Column:
        same = lambda x, i: F.coalesce(x["key"] == F.get(pairs, i)["key"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(phrase)),
                                                                       F.lit(phrase))),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    return _with(_with(_with(F.transform(words, lambda x: F.xxhash64(x)), places), repeated), covered)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole text and what ``n_lines`` it has with a word."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.withColumn("words", F.filter(F.split(text, SPACE), lambda x: x != ""))
            .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_lines": F.size("lines").cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": repeated_words("words"),
            }).drop("words", "lines"))


def rule_scores() -> Column:
    """What each rule measures, in thousandths: symbols, repeated lines, repeated wording."""
    def share(part: str, whole: str) -> Column:
        return F.floor(1000 * F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("long")

    return F.array(share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"))


def allowed_rejections(good: str, limit: float, error: Column) -> Column:
    """The most of ``good`` documents a cutoff may reject to prove a rate below ``limit``.

    That is the largest k such that, at a rate of ``limit``, k or fewer rejections
    have at most the probability ``error``; -1 if even none would prove nothing.
    """
    n = F.col(good).cast("double")
    start = F.struct(F.lit(0.0).alias("log_term"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("best"))

    def step(state: Column, k: Column) -> Column:
        log_term = F.when(k == 0, n * math.log1p(-limit)).otherwise(
            state["log_term"] + F.log((n - k + 1) / k) + math.log(limit / (1 - limit)))
        return _with(log_term, lambda term: _with(state["total"] + F.exp(term), lambda total: F.struct(
            term.alias("log_term"), total.alias("total"), F.when(total <= error, k).otherwise(state["best"]).alias("best"))))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * limit).cast("long")), start, step, lambda x: x["best"])


def controlled_cutoffs(scored: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTIONS,
                       error: float = ERROR) -> DataFrame:
    """``stratum`` and its ``cutoffs`` by rule number; a score at or above one rejects.  The null stratum stands for those without labels.

    ``scored`` has ``doc_id``, ``stratum`` and ``scores``; ``labels`` has ``doc_id``
    and ``quality`` (1: good).  A cutoff must also reject no fewer poor documents
    than good ones.  Which limit and whose cutoff holds depends on the number of
    good documents only.  A cutoff from all strata is raised where it would reject more of a
    stratum's own good documents than the wider limit allows.
    """
    key = ["pooled", "stratum", "rule"]
    rows = (scored.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
            .select("stratum", F.posexplode("scores").alias("rule", "score"), (F.col("quality") == 1).cast("long").alias("good"))
            .groupBy("stratum", "rule", "score").agg(F.sum("good").alias("good"), F.count("*").alias("labelled"))
            .withColumn("pooled", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("stratum", F.when(F.col("pooled"), "").otherwise(F.col("stratum")))
            .groupBy(*key, "score").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")))
    totals = rows.groupBy(key).agg(F.sum("good").alias("all_good"))
    share = F.lit(error / max(totals.count(), 1))
    strict, wider = (allowed_rejections("all_good", x, share) for x in (limit, max(limit, WIDER)))
    allowed = totals.withColumn("allowed", _with(strict, lambda x: F.when(x >= 0, x).otherwise(wider)))
    above = Window.partitionBy(key).orderBy(F.desc("score"))
    rejected = rows.withColumns({"good": F.sum("good").over(above), "labelled": F.sum("labelled").over(above)})
    proved = (rejected.join(allowed, key).where("score > 0 and good <= allowed and labelled >= 2 * good")
              .groupBy(key).agg(F.min("score").alias("cutoff")))
    # Just above the highest score at which a stratum's own good documents speak against a cutoff.
    floors = (rejected.join(totals, key).where(F.col("good") > max(limit, WIDER) * F.col("all_good"))
              .groupBy(key).agg((F.max("score") + 1).alias("floor")))
    few = F.col("pooled") | (F.col("allowed") < 0)
    own = allowed.join(floors, key, "left").select(
        F.when(~F.col("pooled"), F.col("stratum")).alias("of"), "rule", few.alias("pooled"), F.when(few, "").otherwise(F.col("stratum")).alias("stratum"),
        F.when(few & ~F.col("pooled"), F.col("floor")).alias("floor"))
    found = F.when(F.col("cutoff").isNotNull(), F.struct("rule", F.greatest("cutoff", "floor").alias("cutoff")))
    return (own.join(proved, key, "left").groupBy(F.col("of").alias("stratum"))
            .agg(F.map_from_entries(F.collect_list(found)).alias("cutoffs")))


def judge_quality(docs: DataFrame, labels: DataFrame, folder: str, limit: float = FALSE_REJECTIONS,
                  error: float = ERROR) -> DataFrame:
    """The measures of each document, whether it fails the base rules, and whether it is kept.

    Strata are the values of ``lang``; documents without one form their own.  The
    measures are stored below ``folder``, since the cutoffs and the verdicts both
    need them.  A null text counts as empty, and an empty one fails the base rules.
    Each row gives a row, also with a null or repeated ``doc_id``; an empty table gives
    an empty one; without labels only the base rules reject.  Further columns are
    ignored.
    """
    measured(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.coalesce(F.col("lang"), F.lit("")).alias("stratum"))).drop("text").write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder).withColumn("scores", rule_scores())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    passed = F.forall(F.map_entries("cutoffs"), lambda x: F.get("scores", x["key"]) < x["value"])
    cutoffs = controlled_cutoffs(scored, labels, limit, error)
    shared = cutoffs.where("stratum is null").first()  # a number for each rule
    unlabelled = [F.get("scores", F.lit(rule)) < cutoff for rule, cutoff in (shared["cutoffs"] if shared else {}).items()]
    passed = F.coalesce(passed, reduce(and_, unlabelled, F.lit(True)))
    return (scored.join(cutoffs, "stratum", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & passed)
            .select("doc_id", *MEASURES, "base_failed", "kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                         work_dir(spark, "quality"))

"""Language identification in two steps: first the family, then the language in it.

Both steps decide between two classes at a time with linear support vector
machines over hashed byte trigrams.  Close relatives are thus told apart by
machines that saw nothing but the two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.texts import blocks, lower_ascii
from airstar.sources.tables import read_table

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tk uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNKNOWN = "und"
FEATURES = 4096
ROWS_PER_LANGUAGE = 1500   # labelled rows that training takes of each language, about

Machine = tuple[str, str, np.ndarray, float]


def trigram_shares(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and a matrix with the square roots of each text's trigram shares."""
    for row, data, offsets in blocks(texts):
        count = len(offsets) - 1
        data = lower_ascii(data).astype(np.uint32)
        grams = np.zeros(len(data), np.uint32)
        grams[:-2] = data[:-2] * 65536 + data[1:-1] * 256 + data[2:]
        grams = (grams * np.uint32(2654435761)) >> np.uint32(20)
        inside = np.ones(len(data), bool)  # the last two bytes of a text start no trigram
        for back in (1, 2):
            ends = offsets[1:] - back
            inside[ends[ends >= offsets[:-1]]] = False
        document = np.repeat(np.arange(count), np.diff(offsets))[inside]
        found = np.bincount(document * FEATURES + grams[inside], minlength=count * FEATURES)
        found = found.reshape(count, FEATURES).astype(np.float32)
        yield row, np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))


def fit_machine(first: np.ndarray, second: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine, positive for ``first``.

    Squared hinge loss with equal weight for both classes, by accelerated gradient steps.
    """
    rows = np.vstack([first, second])
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    side = np.repeat([1.0, -1.0], [len(first), len(second)]).astype(np.float32)
    share = np.repeat([0.5 / len(first), 0.5 / len(second)], [len(first), len(second)]).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        after = ahead - 0.25 * (penalty * ahead - 2 * rows.T @ (share * side * short))
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights[:-1], float(weights[-1])


def fit_pairs(rows: np.ndarray, labels: np.ndarray) -> list[Machine]:
    """One machine for each two classes."""
    return [(a, b, *fit_machine(rows[labels == a], rows[labels == b])) for a, b in combinations(sorted(set(labels)), 2)]


def decide(rows: np.ndarray, classes: list[str], machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most duels, ties by margin, and the odds of its closest duel as a share."""
    if len(classes) == 1:
        return np.zeros(len(rows), np.int64), np.ones(len(rows))
    place = {x: k for k, x in enumerate(classes)}
    votes = np.zeros((len(rows), len(classes)))
    least = np.full((len(rows), len(classes)), np.inf)
    for a, b, weights, offset in machines:
        margin = np.clip(rows @ weights + offset, -30, 30)
        for own, value in ((place[a], margin), (place[b], -margin)):
            votes[:, own] += (value > 0) + np.tanh(value) / (4 * len(classes))
            least[:, own] = np.minimum(least[:, own], value)
    best = votes.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * least[np.arange(len(rows)), best]))


class LanguageModel:
    """Machines between families, and between the languages of each family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(x, x) for x in languages], object)
        self.families = sorted(set(families))
        self.between = fit_pairs(rows, families)
        self.members = [sorted(set(languages[families == f])) for f in self.families]
        self.within = [fit_pairs(rows[families == f], languages[families == f]) for f in self.families]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row of trigram shares."""
        family, score = decide(rows, self.families, self.between)
        found = np.empty(len(rows), object)
        for k, members in enumerate(self.members):
            own = np.flatnonzero(family == k)
            if len(own):
                best, closer = decide(rows[own], members, self.within[k])
                found[own] = np.array(members, object)[best]
                score[own] *= closer
        return found, score


def train(labelled: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from ``text`` and ``lang``; None if no row has both.

    Takes about ``per_language`` rows of each language, chosen by a hash of their
    texts' trigram-free key column ``doc_id``; only their features reach the driver.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shares in trigram_shares(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(row, len(shares)),
                     pa.array([x.tobytes() for x in shares.astype(np.float16)], pa.binary())], ["lang", "shares"])

    found = drawn.select("lang", "text").mapInArrow(features, "lang string, shares binary").toArrow()
    languages = np.array(found.column("lang").to_pylist(), object)
    rows = np.array([np.frombuffer(x, np.float16) for x in found.column("shares").to_pylist()], np.float32)
    return LanguageModel(rows, languages) if len(rows) else None


def _predict(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            if model:
                for row, shares in trigram_shares(batch.column("text")):
                    languages[row:row + len(shares)], scores[row:row + len(shares)] = model.predict(shares)
            languages[~known], scores[~known] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"])
    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the third of all that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def identify_languages(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """The language of each document, learned from those that carry a label.

    Learns from ``text`` and ``lang`` of rows that are not held out, and predicts
    from whole texts alone.  A null text or one without a letter is ``und`` with
    score 0, and so is every text if there is nothing to learn from.  Each row gives
    a row, also with a null or repeated ``doc_id`` (a null one is never held out); an
    empty table gives an empty one.  Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang",
                       F.coalesce(held_out(), F.lit(False)).alias("held_out"))
    model = train(docs.where("not held_out"), per_language)
    return docs.select("doc_id", "held_out", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")).mapInArrow(
        _predict(model), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))

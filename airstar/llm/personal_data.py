"""Finding personal data: strict patterns, and weakly supervised further spans.

Spans that fit a strict pattern are always reported.  Looser candidates (a phone
number without its plus sign, a written-out e-mail address, a credential) are
judged without labelled data.  Labelers, each a simple rule on the span's form,
on word lists or on its context, vote or abstain.  Expectation-maximisation over
the counts of all vote patterns estimates how reliable each labeler is, and the
resulting odds train the final classifier over the spans' features.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.texts import document_texts
from airstar.session import work_dir
from airstar.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only; no later start in it could do better.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidates beyond the strict patterns.
LOOSE = {
    "phone": re.compile(r"(?<![0-9.+-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9.-])"),
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+"
                        r"(?:\x20?[\[(]dot[\])]\x20?[A-Za-z0-9-]+)+"),
    "secret": re.compile(r"(?<=[=:\x20\"'])[A-Za-z0-9_/+-]{16,}+"),
}
# Words that announce a kind, in several languages.
ANNOUNCED = {
    "phone": re.compile(r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|mobile|mobil|call|fax|cell)\b"),
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|correo|courriel|contact|write)\b"),
    "secret": re.compile(r"(?i)(?:token|secret|password|passwd|pwd|api_?key|access_?key)\b"),
}
# Endings of common mail domains, and openings of well-known kinds of keys.
GAZETTEER = {
    "phone": re.compile(r"^\(?(?:800|888|877|866|555|0[0-9]+)\)?"),
    "email": re.compile(r"(?i)(?:com|org|net|edu|de|fr|es|uk|io)$"),
    "secret": re.compile(r"^(?:AKIA|ghp_|gho_|sk-|pk_|xox[abp]-|eyJ)"),
}
LABELERS = 4
PRIOR = 0.5
SPAN = "struct<kind:int,start:int,until:int>"
FOUND = f"doc_id long, base array<{SPAN}>, loose array<struct<kind:int,start:int,until:int,votes:int,features:int>>"


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs: scanning for the part before it would be slow."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, (end := found.end())
        at = text.find("@", max(end, at + 1))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every span that fits a strict pattern, in that order."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _votes(kind: str, span: str, before: str, after: str) -> tuple[int, int]:
    """Votes of the labelers (two bits each: for, against) and the features of a candidate."""
    letters, digits = sum(c.isalpha() for c in span), len(_digits(span))
    mixed = letters >= 4 and digits >= 4 if kind == "secret" else True
    announced, listed = bool(ANNOUNCED[kind].search(before)), bool(GAZETTEER[kind].search(span))
    quoted = before[-1:] in "\"'" and after[:1] in "\"'" and before[-1:] != ""
    assigned = bool(re.search(r"[=:]\s?[\"']?$", before))
    form = {"phone": 9 <= digits <= 12, "email": True, "secret": mixed and len(span) >= 20}[kind]
    wordlike = kind == "secret" and digits == 0
    cast = (1 if form else 2, 1 if announced else 0, 1 if listed else 0,
            2 if wordlike else 1 if quoted or assigned else 0)
    features = sum(bool(x) << k for k, x in enumerate((announced, listed, quoted, assigned, form, mixed, wordlike)))
    return sum(x << 2 * k for k, x in enumerate(cast)), features << 3 | KINDS.index(kind)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Candidates apart from the spans already taken (sorted by start): kind, start, end, votes and features."""
    found, starts = [], [s for s, _, _ in taken]
    reach = [0, *accumulate((e for _, _, e in taken), max)]  # how far the first spans go
    for kind, pattern in LOOSE.items():
        if kind == "email" and "dot" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            if reach[bisect_left(starts, end)] > start:
                continue
            votes, features = _votes(kind, match[0], text[max(0, start - 24):start], text[end:end + 2])
            found.append((KINDS.index(kind), start, end, votes, features))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.int32()), ("start", pa.int32()), ("until", pa.int32())]
    judged = [*span, ("votes", pa.int32()), ("features", pa.int32())]
    for batch in batches:
        base, loose = [], []
        for text in batch.column("text"):
            text = text.as_py()
            strict = strict_spans(text)
            base.append([{"kind": k, "start": s, "until": e} for s, k, e in strict])
            loose.append([dict(zip(("kind", "start", "until", "votes", "features"), x)) for x in loose_spans(text, strict)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(pa.struct(span))),
                                          pa.array(loose, pa.list_(pa.struct(judged)))], ["doc_id", "base", "loose"])


def estimate_odds(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate with each vote pattern is real, by expectation-maximisation.

    ``votes`` has a row per pattern: 1 for, 2 against, 0 no vote.  Labelers count as
    independent; each has its own rates of every vote on real and on other spans.
    """
    real = np.clip(PRIOR + 0.3 * ((votes == 1).sum(axis=1) - 1.5 * (votes == 2).sum(axis=1) - 1), 0.05, 0.95)
    for _ in range(rounds):
        total = np.log([(real * counts).sum() + 1, ((1 - real) * counts).sum() + 1])
        score = np.tile(total, (len(votes), 1))
        for labeler in votes.T:
            for side, weight in enumerate((real * counts, (1 - real) * counts)):
                rates = np.bincount(labeler, weight, 3) + 1
                score[:, side] += np.log(rates / rates.sum())[labeler]
        real = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -50, 50)))
    return real


def fit_classifier(features: np.ndarray, real: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression on weighted rows of 0 and 1; the last one is the offset."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    weights, share = np.zeros(rows.shape[1]), counts / counts.sum()
    for _ in range(steps):
        shown = 1 / (1 + np.exp(-rows @ weights))
        weights -= 2.0 * (rows.T @ (share * (shown - real)) + 1e-3 * weights)
    return weights


def _bits(codes: np.ndarray) -> np.ndarray:
    """Features as columns of 0 and 1, the kind one column each."""
    return np.column_stack([codes >> k & 1 for k in range(3, 10)] + [(codes & 7) == k for k in range(len(KINDS))]).astype(float)


def accepted_features(found: DataFrame) -> list[int]:
    """Codes of the feature sets that the final classifier takes for personal data.

    Learns from all candidates; their number of distinct votes and features is fixed by the labelers.
    """
    seen = (found.select(F.explode("loose").alias("x")).groupBy("x.votes", "x.features").count()
            .orderBy("votes", "features").collect())
    if not seen:
        return []
    votes, codes, counts = (np.array([r[k] for r in seen]) for k in range(3))
    real = estimate_odds(np.column_stack([votes >> 2 * k & 3 for k in range(LABELERS)]), counts)
    weights = fit_classifier(_bits(codes), real, counts)
    distinct = np.unique(codes)
    shown = np.hstack([_bits(distinct), np.ones((len(distinct), 1))]) @ weights
    return distinct[shown > math.log(0.8 / 0.2)].tolist()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def line(spans) -> str:
        return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))

    for batch in batches:
        rows = []
        for doc, base, more in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "base", "more"))):
            base, more = ([(x["start"], x["kind"], x["until"]) for x in spans] for spans in (base, more))
            kinds = [k for _, k, _ in base]
            rows.append((doc, *(kinds.count(k) for k in range(4)), hashlib.sha256(line(base).encode()).hexdigest(),
                         line(base + more)))
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if k < 5 else pa.string()) for k, x in enumerate(columns)],
                                         ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def _candidates(docs: DataFrame, folder: str) -> DataFrame:
    document_texts(docs).mapInArrow(_scan, FOUND).write.parquet(folder)
    return docs.sparkSession.read.schema(FOUND).parquet(folder)


def find_personal_data(docs: DataFrame, folder: str) -> DataFrame:
    """Spans of personal data in each whole text: ``base`` (strict) and ``more`` (learned).

    A span has the number of its kind in ``KINDS``, its first code point and the one
    after its last.  The candidates are kept below ``folder`` while the classifier
    learns from them, so texts are scanned once.  Null and empty texts have no spans.
    Each row gives a row, also with a null or repeated ``doc_id``; an empty table
    gives an empty one.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = _candidates(docs, folder)
    taken = accepted_features(found)
    more = F.filter("loose", lambda x: x["features"].isin(taken) if taken else F.lit(False))
    return found.select("doc_id", "base", F.transform(more, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["until"].alias("until"))).alias("more"))


def redacted(text: str, accepted: frozenset[int]) -> str:
    """The text with each span replaced by its kind; those that overlap go as one, named by the first and longest."""
    strict = strict_spans(text)
    spans = [(start, -end, kind) for start, kind, end in strict]
    spans += [(start, -end, kind) for kind, start, end, _, features in loose_spans(text, strict) if features in accepted]
    parts, edge = [], 0
    for start, end, kind in sorted(spans):
        if start >= edge:
            parts += text[edge:start], f"[{KINDS[kind]}]"
        edge = max(edge, -end)
    return "".join(parts) + text[edge:]


def _redact(accepted: frozenset[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else redacted(x, accepted) for x in batch.column("text").to_pylist()]
            new = {"text": texts, "n_chars": [None if x is None else len(x) for x in texts]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(k) for k, f in enumerate(batch.schema)], schema=batch.schema)
    return run


def redact(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the kind of each piece of personal data in its place, as in ``[email]``.

    ``n_chars``, if there is such a column, follows the text.  The first scan only teaches the
    classifier; the second one redacts each row by itself, whatever its ``doc_id``.  Null texts
    stay null, and all other columns stay as they are.
    """
    accepted = frozenset(accepted_features(_candidates(docs, folder)))
    return docs.mapInArrow(_redact(accepted), docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of strict spans per kind, a digest of them, and all spans of each document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), work_dir(spark, "personal-data"))
    return found.mapInArrow(_joined, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                     "base_sha256 string, spans string")

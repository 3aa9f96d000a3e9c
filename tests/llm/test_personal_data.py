import random
import re
import time

import numpy as np

from airstar.llm.personal_data import (KINDS, emails, estimate_odds, find_personal_data, loose_spans, passes_luhn,
                                       personal_data, redact, strict_spans)
from airstar.session import work_dir

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_search(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(CARD, text) if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def test_strict_spans_equal_a_plain_search():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "1", "25", "300", "4111111111111111", "+", " ", "-", "(", ")", "é", "10.0.0.1", "+1 (555) 010-2030"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert strict_spans(text) == plain_search(text), text


def test_long_runs_are_fast():
    assert strict_spans("1" * 200_000 + "a" * 200_000 + "@") == []
    assert list(emails("@" * 100_000)) == []


def test_learned_spans(spark, documents):
    # Invented contact details and keys.
    texts = [f"you can call phone ({200 + i}) 555-01{i:02d} today" for i in range(30)]
    texts += [f'set token = "{i:04d}ab12cd34ef56ab78cd90" and go' for i in range(30)]
    texts += ["only plain words stand here", "", None, "an exceptionallylongwordwithoutnumbers here", "mail a.b@example.com or +1 555 010 2030"]
    found = {r.doc_id: r for r in find_personal_data(documents(texts), work_dir(spark, "test-personal-data")).collect()}
    assert [KINDS[x.kind] for x in found[3].more] == ["phone"] and [KINDS[x.kind] for x in found[40].more] == ["secret"]
    assert all(not found[i].base and not found[i].more for i in (60, 61, 62, 63))
    assert [KINDS[x.kind] for x in found[64].base] == ["email", "phone"]
    assert find_personal_data(documents([]), work_dir(spark, "test-personal-data")).count() == 0


def test_clean_documents_stay_clean(spark, sf0001):
    rows = personal_data(spark, sf0001).collect()
    spans = sum(bool(r.spans) for r in rows)
    assert 0 < spans < len(rows) / 4
    assert all(r.n_email == r.spans.count("email:") for r in rows)


def test_reliable_labelers_are_found():
    rng = np.random.default_rng(5)
    real = rng.random(20_000) < 0.4
    votes = np.column_stack([np.where(rng.random(len(real)) < rate, real, ~real) for rate in (0.95, 0.9, 0.6, 0.85)])
    patterns, place, counts = np.unique(np.where(votes, 1, 2), axis=0, return_inverse=True, return_counts=True)
    odds = estimate_odds(patterns, counts)[place.ravel()]
    assert ((odds > 0.5) == real).mean() > 0.95


def test_redaction(spark, documents):
    # Invented addresses.
    texts = ["é mail a.b@example.com, ip 10.0.0.1!", "+4222222222222, both a phone and a card number", "nothing", None, ""]
    docs = documents(texts).selectExpr("doc_id", "text", "length(text) as n_chars")
    found = {r.doc_id: r for r in redact(docs, work_dir(spark, "test-personal-data")).collect()}
    assert found[0].text == "é mail [email], ip [ip]!" and found[0].n_chars == len(found[0].text)
    assert not any(c.isdigit() for c in found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == texts[2:]


def test_overlapping_spans_are_redacted_whole(spark, documents):
    # Invented numbers and addresses.
    texts = ["call +33.1.42.68.53.00 now", "to 4111111111111111@example.com, x4111111111111111.b@example.com!"]
    docs = documents(texts).selectExpr("doc_id", "text", "length(text) as n_chars")
    found = {r.doc_id: r.text for r in redact(docs, work_dir(spark, "test-personal-data")).collect()}
    assert found == {0: "call [phone] now", 1: "to [email], [email]!"}


def test_long_credentials_are_candidates():
    # An invented key.
    text = "token=" + "ab12" * 100 + " end"
    assert [x[:3] for x in loose_spans(text, [])] == [(KINDS.index("secret"), 6, 406)]


def test_every_row_is_redacted_by_itself(spark):
    """Rows without an id or with the same one, and columns that could be mistaken for the scan's own.  Invented addresses."""
    rows = [(None, "mail a.b@example.com", 1, "x"), (7, "mail c.d@example.com", 2, None), (7, "ip 10.0.0.1", 3, "y"), (8, None, None, "z"), (9, "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, spans string")
    found = redact(docs, work_dir(spark, "test-personal-data"))
    assert found.schema == docs.schema
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [
        (None, "mail [email]", 12, "x"), (7, "mail [email]", 12, None), (7, "ip [ip]", 7, "y"), (8, None, None, "z"), (9, "", 0, "")]))


def test_long_names_before_a_written_out_at_sign():
    # An invented address.
    text = "write " + "ab." * 50 + "c (at) example (dot) com"
    assert [x[:3] for x in loose_spans(text, [])] == [(KINDS.index("email"), 6, len(text))]


def test_many_contacts_take_linear_time():
    """Candidates next to strict spans: exactly those that overlap none are found.  Invented numbers and addresses."""
    part = "call 030-1234-5678 or a@example.com, +49 30 1234 5678; "
    text = part * 4000
    start = time.process_time()
    found = loose_spans(text, strict_spans(text))
    assert time.process_time() - start < 5
    assert [x[:3] for x in found] == [(3, k * len(part) + 5, k * len(part) + 18) for k in range(4000)]

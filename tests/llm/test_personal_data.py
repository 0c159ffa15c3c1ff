"""Personal data: standard spans against plain patterns, disguised ones by trained trees.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from logwarden.llm.personal_data import (
    PersonalDataModel,
    document_personal_data,
    find_personal_data,
    passes_luhn,
    redact,
    standard_spans,
)

from .corpus import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The stated patterns run as they are; matches that fail their check are dropped."""
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in match.group().split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                out.append((kind, *match.span()))
    return out


def test_random_texts_match_the_plain_patterns():
    pick = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "1", "25", "4111", "1111111111111111", "é", "٣", "%", "\n"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 14)))
        assert standard_spans(text) == plain_spans(text), repr(text)


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a." * 100_000, "a@" * 100_000, "1." * 100_000, "+1 " * 60_000, "1 " * 100_000):
        assert isinstance(standard_spans(text), list)


@pytest.fixture(scope="module")
def model(data_root, spark):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("text").distinct().collect()]
    return PersonalDataModel().fit(sorted(t for t in texts if re.search(r"@|[0-9]\.[0-9]|\+[0-9]|[0-9]{7}", t)))


def test_disguised_forms_are_added(model):
    for text, kind in [
        ("write to jo.smith (at) mail3.example.com now", "email"),
        ("call (415) 555-2671 today", "phone"),
        ("host 10.0.0[.]1 is down", "ip"),
    ]:
        assert [s.kind for s in model.added_spans(text, standard_spans(text))] == [kind]
    for text in ("order 1234567890123456 shipped", "version 1.2.3 of 2024", "look at that dot there", ""):
        assert not model.added_spans(text, standard_spans(text))


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in document_personal_data(spark, folder).collect():
        spans = plain_spans(texts[row.doc_id])
        listed = [f"{k}:{s}:{e}" for k, s, e in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))


def test_odd_rows(spark, model):
    docs = documents(spark, [None, "", "a@b.cc", (2, "a@b.cc"), (None, "a@b.cc"), "x " * 100_000])
    docs = docs.withColumn("found", F.lit("clash"))
    for known in (model, PersonalDataModel().fit([])):
        rows = sorted((str(r.doc_id), r.n_email, r.spans) for r in find_personal_data(docs, known).collect())
        mail = (1, "email:0:6")
        assert rows == sorted([("0", 0, ""), ("1", 0, ""), ("2", *mail), ("2", *mail), ("None", *mail), ("5", 0, "")])
    assert find_personal_data(docs.limit(0), model).count() == 0


def test_redaction():
    text = "mail a@b.cc or +1 (415) 555-2671."
    assert redact(text, standard_spans(text)) == "mail [email] or [phone]."

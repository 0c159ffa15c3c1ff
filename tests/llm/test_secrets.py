"""Secrets against Python's regular expressions and plain test statistics; all keys are made up."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from logwarden.llm.common import read_documents
from logwarden.llm.secrets import find_secrets, matches, randomness, secret_spans

from .corpus import documents

FORMS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def plain_spans(text):
    found = [(m.start(), form, kind, m.end()) for form, (kind, (pattern, keep)) in enumerate(FORMS.items()) for m in pattern.finditer(text or "") if keep(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def key(pick, alphabet, size):
    return "".join(pick.choices(alphabet, k=size))


def test_known_forms(spark):
    pick = random.Random(5)
    parts = ["token", "Token", "api_key", "APIKEY", "password", "=", " : ", ":", '"', "'", " ", "\n", "é😀", "AKIA", "AKIA" + "X9" * 8, "ab12" * 6, "abc", "value-1", "x" * 30, "."]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(1500)]
    texts += [None, "", "token=token:abcdefg", "secret = " + "s" * 50_000, "token=abcdef " * 3000]
    docs = documents(spark, [*texts, (3, "token=abcdef"), (None, "token=abcdef")]).withColumnRenamed("lang", "known")
    found = find_secrets(docs).collect()
    expected = [(i, plain_spans(t)) for i, t in [*enumerate(texts), (3, "token=abcdef"), (None, "token=abcdef")]]
    assert sorted(((r.doc_id, [tuple(s) for s in r.known]) for r in found), key=str) == sorted(expected, key=str)
    assert find_secrets(docs.limit(0)).count() == 0


def test_matches_keep_their_places(spark):
    texts = ["", "b", "ab", "aab", "😀a b aa", "a" * 3 + "b" * 2000 + "ab" * 1000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", matches(F.col("text"), "a+").alias("m")).collect()
    for row in rows:
        assert [tuple(m) for m in row.m] == [(m.start(), m.end(), m[0]) for m in re.finditer("a+", row.text)]


@pytest.mark.parametrize("size", [24, 40, 200])
def test_random_strings_look_random(spark, size):
    """Few random strings have a low p-value in any encoding, and ordinary names nearly always do."""
    pick = random.Random(size)
    alphabets = [string.digits + "abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"]
    drawn = [key(pick, alphabet, size) for alphabet in alphabets for _ in range(300)]
    chances = spark.createDataFrame([(t,) for t in drawn], "t string").select(randomness(F.col("t"))).collect()
    low = sum(c is not None and c < 0.02 for (c,) in chances)
    assert low < 0.06 * len(drawn)
    names = ["the_quick_brown_fox_2_jumps_over", "getUserAccountByIdentifier2", "2024-01-02-release-notes-final", "aaaaaaaaaaaaaaaaaaaaaaaa1", "a1" * 20]
    ordinary = spark.createDataFrame([(t,) for t in names], "t string").select(randomness(F.col("t"))).collect()
    assert all(c < 0.02 for (c,) in ordinary), ordinary
    none = spark.createDataFrame([("1234567890" * 3,), ("onlyletters",)], "t string").select(randomness(F.col("t"))).collect()
    assert [c for (c,) in none] == [None, None]


def test_random_keys_are_found_among_names(spark):
    pick = random.Random(9)
    words = ["account", "service", "customer", "release", "version", "testing", "settings", "profile"]
    names = ["-".join(pick.choices(words, k=4)) + f"-{pick.randint(1, 99)}" for _ in range(600)]
    keys = [key(pick, string.ascii_letters + string.digits, 40) for _ in range(60)]
    docs = documents(spark, [f"see {t} here" for t in [*names, *keys]])
    found = {r.doc_id for r in find_secrets(docs).filter("size(random) > 0").collect()}
    assert len(found - set(range(600))) >= 57
    assert len(found & set(range(600))) <= 6


def test_documents(spark, data_root):
    docs = read_documents(spark, f"{data_root}/sf0.01")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = secret_spans(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == kind for s in spans) for kind in FORMS)
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == written
        starts = [int(s.split(":")[1]) for s in row.spans.split(",") if s]
        assert starts == sorted(starts)

"""Leaks against a brute-force search, at phrase and proximity matches."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from logwarden.llm import decontamination
from logwarden.llm.decontamination import benchmark_leaks, drop_leaking_documents, find_leaks

from .corpus import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def brute_force(texts: dict, items: dict, window: int = 10) -> dict:
    """{doc_id: (n_words, n_hit, item ids)} by comparing every position with every window."""
    windows = {}
    for item, text in items.items():
        terms = split(text)
        for start in range(max(1, len(terms) - window + 1) if terms else 0):
            windows.setdefault(tuple(terms[start : start + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        terms, hit, found = split(text), set(), set()
        for size in lengths:
            for start in range(len(terms) - size + 1):
                if owners := windows.get(tuple(terms[start : start + size])):
                    hit.update(range(start, start + size))
                    found |= owners
        out[doc] = len(terms), len(hit), sorted(map(str, found))
    return out


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_given_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    expected = {
        doc: (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
        for doc, (n, hit, found) in brute_force(texts, items).items()
    }
    assert {r[0]: tuple(r)[1:6] for r in benchmark_leaks(spark, folder).collect()} == expected
    assert any(leak for *_, leak in expected.values())


def test_random_words_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice("aB c, d é 7".split()) for _ in range(n))
    texts = {n: text(pick.randint(0, 60)) for n in range(80)}
    items = [text(n) for n in (3, 4, 5, 6, 4, 12)] + ["", None, "...", "only here"]
    found = find_leaks(documents(spark, list(texts.items())), benchmark(spark, items), window=4).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == brute_force(texts, dict(enumerate(items)), 4)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "x one two three y", (2, "one two three"), (None, "one two three"), "one"])
    docs = docs.withColumns({"segment": F.lit("clash"), "items": F.lit("clash")})
    items = benchmark(spark, ["one two three"])
    rows = sorted((str(r.doc_id), r.n_words, r.n_hit) for r in find_leaks(docs, items).collect())
    assert rows == sorted([("0", 0, 0), ("1", 0, 0), ("2", 5, 3), ("2", 3, 3), ("None", 3, 3), ("5", 1, 0)])
    kept = drop_leaking_documents(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 5, None}
    assert find_leaks(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_leaks(docs, items.limit(0)).collect()} == {0}


def test_proximity(spark):
    docs = documents(spark, ["alpha then beta gamma", "alpha beta gamma", "alpha far far away beta gamma"])
    items = benchmark(spark, ["alpha beta gamma"])
    near = find_leaks(docs, items, slop=1).filter("n_hit > 0").collect()
    exact = find_leaks(docs, items).filter("n_hit > 0").collect()
    assert {r.doc_id for r in near} == {0, 1} and {r.doc_id for r in exact} == {1}

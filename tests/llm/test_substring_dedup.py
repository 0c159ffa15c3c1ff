"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from logwarden.llm import repeats
from logwarden.llm.substring_dedup import deduplicated_documents, remove_repeated_passages

from .corpus import documents


def brute_force(texts: dict, size: int = 13) -> dict:
    first, out = {}, {}
    split = {doc: re.findall(r"[^\x20\x09-\x0D]+", texts[doc] or "") for doc in sorted(texts)}
    for doc, terms in split.items():
        for n in range(len(terms) - size + 1):
            first.setdefault(tuple(terms[n : n + size]), doc)
    for doc, terms in split.items():
        gone = set()
        for n in range(len(terms) - size + 1):
            if first[tuple(terms[n : n + size])] < doc:
                gone.update(range(n, n + size))
        kept = " ".join(t for n, t in enumerate(terms) if n not in gone)
        out[doc] = (len(terms), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(frame) -> dict:
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in frame.collect()}


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = brute_force(texts)
    assert found(deduplicated_documents(spark, folder)) == expected
    assert any(removed for _, removed, _ in expected.values())


def test_few_different_words_in_small_batches(spark, monkeypatch):
    pick = random.Random(6)
    texts = {doc: " ".join(pick.choice("ab") for _ in range(pick.randint(0, 40))) for doc in range(60)}
    assert found(remove_repeated_passages(documents(spark, list(texts.items())), 7)) == brute_force(texts, 7)
    batches = repeats.anchor_groups.__defaults__
    monkeypatch.setattr(repeats.anchor_groups, "__defaults__", (5,))
    line = "the same line of words is found in very many of these documents here"
    texts = {doc: f"{doc} {line} {doc % 5} {line} end" for doc in range(40)}
    assert found(remove_repeated_passages(documents(spark, list(texts.items())))) == brute_force(texts)
    assert batches != (5,)


def test_common_phrases_go_by_whole_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 3)
    pick = random.Random(8)
    texts = {doc: " ".join(pick.choice("abc") for _ in range(pick.randint(0, 50))) for doc in range(60)}
    assert found(remove_repeated_passages(documents(spark, list(texts.items())), 7)) == brute_force(texts, 7)
    line = "a phrase that is found in nearly every document of the whole table and goes on"
    texts = {doc: f"{doc} {doc % 7} {line} {doc % 5} {line} {doc % 3} {line}" for doc in range(50)}
    texts[50] = f"{texts[3]} {texts[4]}"
    assert found(remove_repeated_passages(documents(spark, list(texts.items())))) == brute_force(texts)


def test_odd_rows(spark):
    line = " ".join(f"w{n}" for n in range(13))
    rows = [(None, line), (1, None), (2, ""), (3, "short copy"), (4, "short copy"), (5, f"x  {line}\ty"), (5, f"x  {line}\ty")]
    rows += [(6, line), (7, "é " * 60_000), (8, "é " * 60_000)]
    docs = documents(spark, rows).withColumns({"node": F.lit("clash"), "anchors": F.lit("clash")})
    kept = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept[:10]) for r in remove_repeated_passages(docs).collect())
    assert kept == sorted(
        [("None", 13, 0, line[:10]), ("1", 0, 0, ""), ("2", 0, 0, ""), ("3", 2, 0, "short copy"), ("4", 2, 0, "short copy")]
        + [("5", 15, 13, "x y")] * 2
        + [("6", 13, 13, ""), ("7", 60_000, 0, ("é " * 5)), ("8", 60_000, 60_000, "")]
    )
    assert remove_repeated_passages(docs.limit(0)).count() == 0

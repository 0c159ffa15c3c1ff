"""Fingerprints: recovered differences, successors over partitions, and odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm.fingerprints import Digests, document_fingerprints, edited, fingerprint_documents, likeness

from .corpus import documents


def test_likeness_counts_exactly_the_differing_paragraphs():
    pick = random.Random(2)
    lines = [f"line {n}" for n in range(3000)]
    pairs = []
    for size in (0, 1, 5, 40, 300, 3000):
        kept = [x for x in lines[:size] if pick.random() < 0.7] + ["again"] * pick.randint(0, 4)
        pairs.append(("\n".join(lines[:size]), "\n".join(kept)))
    one, other = Digests([a for a, _ in pairs]), Digests([b for _, b in pairs])
    every = np.arange(len(pairs))
    found = likeness(one, every, other, every)
    for n in every:
        a, b = (set(d.values[d.cuts[n] : d.cuts[n + 1]]) for d in (one, other))
        assert found[n] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def check(rows, ordered):
    """``ordered`` holds (doc_id, text) in order; every document occurs once."""
    expected = sorted(
        (str(doc), len(text), hashlib.sha256(edited(text, ordered[(n + 1) % len(ordered)][1]).encode()).hexdigest())
        for n, (doc, text) in enumerate(ordered)
    )
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == expected


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_fingerprints(spark, folder).collect()
    check(rows, sorted(texts.items()))
    long = [r for r in rows if r.n_chars > 400]
    assert np.mean([r.near_edited for r in long]) > 0.5 > 0.2 > np.mean([r.near_next for r in long])
    prints = {}
    for row in rows:
        assert prints.setdefault(texts[row.doc_id], row.fingerprint) == row.fingerprint
    assert len(set(prints.values())) == len(prints)


def test_odd_rows(spark):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "é" * 9), (4, "word " * 50_000), (900, "same"), (900, "same")]
    docs = documents(spark, rows).withColumns({"part": F.lit("clash"), "key": F.lit("clash")})
    check(fingerprint_documents(docs).collect(), [(i, t or "") for i, t in rows])
    one = fingerprint_documents(docs.filter("doc_id = 3")).collect()
    assert len(one) == 1 and one[0].near_edited == one[0].near_next == 1.0
    assert fingerprint_documents(docs.limit(0)).count() == 0

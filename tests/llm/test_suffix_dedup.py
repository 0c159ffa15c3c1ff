"""Repeated strings against a brute-force search over all positions."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from logwarden.llm import repeats, suffix_dedup
from logwarden.llm.suffix_dedup import documents_without_repeats, remove_repeated_strings

from .corpus import documents


def brute_force(texts: dict, size: int = 100) -> dict:
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data) + 1)
        for n in range(len(data) - size + 1):
            string = data[n : n + size]
            if string in seen:
                gone[n : n + size] = b"\1" * size
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        runs = sum(1 for a, b in zip(b"\0" + gone, gone, strict=False) if b and not a)
        out[doc] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def found(frame) -> dict:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect()}


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = brute_force(texts)
    assert found(documents_without_repeats(spark, folder)) == expected
    assert any(removed for _, removed, *_ in expected.values())


def test_few_letters_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH", 7)
    pick = random.Random(6)
    for letters in ("a", "ab", "xyé"):
        texts = {doc: "".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for doc in range(40)}
        assert found(remove_repeated_strings(documents(spark, list(texts.items())), 9)) == brute_force(texts, 9)


def test_common_strings_go_by_their_hashes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 3)
    pick = random.Random(7)
    for letters in ("a", "ab", "xyé"):
        texts = {doc: "".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for doc in range(40)}
        assert found(remove_repeated_strings(documents(spark, list(texts.items())), 9)) == brute_force(texts, 9)


def test_odd_rows(spark):
    text = "".join(f"{n} " for n in range(60))
    rows = [(None, text), (1, None), (2, ""), (3, "short copy"), (4, "short copy"), (5, f"x{text}y"), (5, f"x{text}y")]
    rows += [(6, text), (7, "é" * 30_000), (8, "é" * 30_000)]
    docs = documents(spark, rows).withColumns({"node": F.lit("clash"), "anchors": F.lit("clash")})
    kept = sorted((str(r.doc_id), r.n_removed, bytes(r.kept)[:10]) for r in remove_repeated_strings(docs).collect())
    size = len(text)
    assert kept == sorted(
        [("None", 0, text[:10].encode()), ("1", 0, b""), ("2", 0, b""), ("3", 0, b"short copy"), ("4", 0, b"short copy")]
        + [("5", size, b"xy")] * 2
        + [("6", size, b""), ("7", 59_998, b"\xc3\xa9"), ("8", 60_000, b"")]
    )
    assert remove_repeated_strings(docs.limit(0)).count() == 0

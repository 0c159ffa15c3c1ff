"""Periodic runs against a plain search of every period and start."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from logwarden.llm.arrays import mixed
from logwarden.llm.common import read_documents
from logwarden.llm.periodic_runs import find_runs, longest_runs, periodic_runs

from .corpus import documents


def plain_runs(words):
    """(start, length, period) of all maximal runs, by comparing words one period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive(pick, most):
    """Made-up words with nested and neighbouring repeats."""
    words = pick.choices("ab", k=pick.randint(1, 6))
    while len(words) < most:
        end = words[-pick.randint(1, min(len(words), 90)) :]
        words += pick.choices("abc", k=pick.randint(0, 9)) if pick.random() < 0.4 else (end * 6)[: pick.randint(1, 5 * len(end))]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_sequences_of_few_words(seed):
    pick = random.Random(seed)
    for _ in range(60):
        words = repetitive(pick, pick.choice([20, 60, 400, 900]))
        values = mixed(np.array([ord(word) for word in words], np.uint64))
        runs = [(s, e - s, p) for s, e, p in find_runs(values, len(words)).tolist() if e - s >= 6]
        assert runs == plain_runs(words)


def test_odd_rows(spark):
    long = "tick tock " * 40_000
    pick = random.Random(1)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "é\t" * 7, "x y x y x y x y z", "x y x y x y x y z", long]
    texts += [" \n".join(repetitive(pick, 300)) for _ in range(40)]
    rows = [*texts, (3, "same id " * 5), (None, "no id " * 5)]
    docs = documents(spark, rows).withColumnRenamed("lang", "runs").withColumnRenamed("source", "collapsed")
    expected = []
    for number, row in enumerate(rows):
        doc_id, text = row if isinstance(row, tuple) else (number, row)
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 80_000, 2)] if text == long else plain_runs(words)
        expected.append((doc_id, len(words), runs, collapse(words, runs)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_longest_run(spark):
    docs = documents(spark, ["no run", "a b a b a b a b z c d c d c d c d z e e e e e e"])
    none, some = sorted(longest_runs(docs).collect())
    empty = hashlib.sha256(b"").hexdigest()
    assert none[1:7] == (0, None, None, None, None, empty)
    assert none.collapsed_sha256 == hashlib.sha256(b"no run").hexdigest()
    lines = b"0,8,2\n9,8,2\n18,6,1\n"
    assert some[1:] == (3, 0, 8, 2, 4000, hashlib.sha256(lines).hexdigest(), hashlib.sha256(b"a b z c d z e").hexdigest())


def test_documents_match_the_plain_version(spark, data_root):
    docs = read_documents(spark, f"{data_root}/sf0.001")
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    for row in periodic_runs(docs).collect():
        words = texts[row.doc_id]
        if len(words) < 3000:
            assert [tuple(run) for run in row.runs] == plain_runs(words)
            assert row.collapsed == collapse(words, plain_runs(words))

"""Source mixing: targets by repeated resharing, totals near the targets, whole documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logwarden.llm.mixing import mix_documents, mixed_documents, source_targets, with_copies

from .corpus import documents


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by resharing the excess of capped sources until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {}
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1000, "c": 500, None: 90},
        {"a": 1, "b": 2, "c": 3, "d": 4000, "e": 0},
        {"only": 5},
        {"é": 100, "z": 100, "Z": 100},
        {"a": 0, "b": 0},
    ],
)
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(frame).collect()}
    assert found == pytest.approx(reshared(sizes))


def test_documents_reach_their_targets(spark, data_root):
    rows = mixed_documents(spark, f"{data_root}/sf0.01").collect()
    again = mixed_documents(spark, f"{data_root}/sf0.01").collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    taken, target = Counter(), {}
    for row in rows:
        assert row.size == len(re.findall(r"[^ \t-\r]+", texts[row.doc_id] or ""))
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.05)


def test_odd_rows_and_mixed_copies(spark):
    rows = [(n, f"w{n} two three", "ab"[n % 2]) for n in range(60)] + [(None, None, None), (5, "", None), (5, "", None)]
    docs = documents(spark, rows).withColumns({"copies": F.lit("clash"), "rate": F.lit("clash")})
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    plain = with_copies(docs.select("doc_id", "text", "source")).filter("copies > 0").collect()
    assert mixed.count() == sum(r.copies for r in plain)
    # A source without words keeps its rows.
    assert mixed.filter("source is null").count() == 3
    assert mix_documents(docs.limit(0)).count() == 0

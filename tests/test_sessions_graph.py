"""Gap sessions and connected components against plain-Python versions on random input."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logwarden.operators.graph import connected_components
from logwarden.operators.sessions import gap_sessions


def _python_sessions(rows, gap):
    out, by_key = {}, {}
    for key, t, tb in rows:
        by_key.setdefault(key, []).append((t, tb))
    for key, items in by_key.items():
        items.sort()
        start, prev = None, None
        for t, tb in items:
            if prev is None or (t - prev).total_seconds() > gap:
                start = (t, tb)
            out[(key, tb)] = start
            prev = t
    return out


@pytest.mark.parametrize("bucket", [30, 3600])
def test_gap_sessions_match_python_across_bucket_edges(spark, bucket):
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    # Made-up rows: a busy key, sparse keys, equal times broken by the tiebreak.
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(5)}"
        t = base + dt.timedelta(seconds=rng.choice([rng.randrange(0, 20000), 3599, 3600, 7200]))
        rows.append((key, t, f"id{i:04d}"))
    df = spark.createDataFrame(rows, "k string, t timestamp, id string")
    got = {
        (r["k"], r["id"]): (r["session_start"], r["session_tiebreak"]["id"])
        for r in gap_sessions(df, ("k",), "t", ("id",), 60, bucket_seconds=bucket).collect()
    }
    want = _python_sessions(rows, 60)
    assert got == want


def _python_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        find(node)
        if group in groups:
            a, b = find(node), find(groups[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            groups[group] = node
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def test_components_match_union_find(spark):
    rng = random.Random(2)
    # Made-up memberships: chains through shared groups, a big group and loners.
    pairs = [(f"n{rng.randrange(60):02d}", f"g{rng.randrange(45)}") for _ in range(80)]
    pairs += [(f"n{i:02d}", "big") for i in range(60, 70)] + [("n99", "solo")]
    df = spark.createDataFrame(pairs, "node string, group string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df).collect()}
    assert got == _python_components(pairs)

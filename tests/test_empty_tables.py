"""Every query on tables without rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from logwarden.catalog import QUERIES

from .compare import TABLES


@pytest.fixture(scope="module")
def empty(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(pq.read_schema(f"{data_root}/sf0.001/{name}.parquet").empty_table(), folder / f"{name}.parquet")
    return str(folder)


#: These have a row for every built-in rule.
PER_RULE = {"signature_rule_hits", "rule_precision_by_label"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs(spark, empty, name):
    assert bool(QUERIES[name](spark, empty).collect()) == (name in PER_RULE)

"""Every query that has reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from logwarden.catalog import QUERIES
from logwarden.plans.reference_sql import all_reference_sql

from .compare import diff, duck

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    missing, extra, cols = diff(QUERIES[name](spark, data_dir), duck(data_dir), REFERENCE[name])
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra over {cols}; "
        f"e.g. missing {list(missing)[:2]}, extra {list(extra)[:2]}"
    )

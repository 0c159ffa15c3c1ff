"""Published topics read back whole, and sketches within their error."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from logwarden.functions.parsing import bytes_to_long
from logwarden.plans import ingest, reports
from logwarden.plans.tables import Tables


@pytest.mark.parametrize("publish", [ingest.log_message_publish, ingest.csv_replay_publish])
def test_every_record_is_published_once(spark, data_root, publish):
    data_dir = f"{data_root}/sf0.01"
    rows = publish(spark, data_dir).collect()
    want = Counter((bytes(r.key), bytes(r.value)) for r in ingest.log_message_encode(spark, data_dir).collect())
    assert Counter((bytes(r.key), bytes(r.value)) for r in rows) == want
    if "partition" in rows[0]:
        places = defaultdict(set)
        for r in rows:
            places[bytes(r.key)].add(r.partition)
        assert all(len(found) == 1 for found in places.values()) and len(set.union(*places.values())) > 1


def test_sketches_stay_within_their_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    log = Tables(spark, data_dir).tolerant().withColumn("b", bytes_to_long("bytes_transferred")).collect()
    sources, sizes = defaultdict(set), defaultdict(list)
    for r in log:
        if r.dest_ip is not None and r.source_ip is not None:
            sources[r.dest_ip].add(r.source_ip)
        if r.b is not None:
            sizes[r.protocol].append(r.b)
    for r in reports.approx_distinct_sources_per_dest(spark, data_dir).collect():
        assert abs(r.est_sources - len(sources[r.dest_ip])) <= max(1, 0.1 * len(sources[r.dest_ip]))
    for r in reports.approx_bytes_quantiles(spark, data_dir).collect():
        values = sizes[r.protocol]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.02) * len(values) and sum(x <= v for x in values) >= (q - 0.02) * len(values)

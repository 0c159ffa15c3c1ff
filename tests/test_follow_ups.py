"""Live follow-ups: the same results as in batch, however the topic is cut, read and stopped."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from logwarden.operators import detect
from logwarden.plans import live
from logwarden.plans.tables import Tables
from logwarden.sources.messages import tolerant_log
from logwarden.sources.topic import landed_stream
from logwarden.streaming.follow_ups import ScanThenInjection, Sessions, follow_up_results, run_follow_up
from logwarden.streaming.jobs import on_time

from .helpers import T0, at, messages, record


def counted(log):
    """Signature alerts of the records that windowed detection counts, by source."""
    return [r for r in detect.signature_alerts(on_time(log), carry=("broker_time",)).collect() if r.source_ip is not None]


def plain_sessions(log, gap=300):
    by_source = defaultdict(list)
    for r in counted(log):
        by_source[r.source_ip].append((r.first_seen, r.partition, r.offset, r.alert_type))
    found = Counter()
    for source, alerts in by_source.items():
        alerts.sort()
        cuts = [i for i in range(1, len(alerts)) if (alerts[i][0] - alerts[i - 1][0]).total_seconds() > gap]
        for start, stop in zip([0, *cuts], [*cuts, len(alerts)]):
            part = alerts[start:stop]
            found[source, part[0][0], part[-1][0], len({a[1:3] for a in part}), len(part), tuple(sorted({a[3] for a in part}))] += 1
    return found


def plain_pairs(log, within=600):
    scans, injections = defaultdict(list), []
    for r in counted(log):
        if r.alert_type == "tool_based_attack":
            scans[r.source_ip].append((r.first_seen, -r.partition, -r.offset))
        elif r.alert_type == "SQL_INJECTION":
            injections.append(r)
    found = Counter()
    for r in injections:
        near = [s for s in scans[r.source_ip] if 0 < (r.first_seen - s[0]).total_seconds() <= within]
        if near:
            scan = max(near)
            found[r.source_ip, r.partition, r.offset, r.first_seen, r.request_path, -scan[1], -scan[2], scan[0]] += 1
    return found


def rows_of(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


KINDS = [(Sessions(), plain_sessions), (ScanThenInjection(), plain_pairs)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_topic(spark, data_root, scale):
    log = Tables(spark, f"{data_root}/{scale}").tolerant(with_broker_time=True)
    assert rows_of(live.stream_source_sessions(spark, f"{data_root}/{scale}")) == plain_sessions(log)
    assert rows_of(live.scan_then_injection_pairs(spark, f"{data_root}/{scale}")) == plain_pairs(log)


def _traffic(spark, seed=1, count=240, partitions=2):
    """Made-up attacks of three sources over ten hours, some late, in arrival order per partition."""
    pick = random.Random(seed)
    rows = []
    for _ in range(count):
        seconds = pick.randint(0, 36_000)
        kind = pick.choice([{"user_agent": "sqlmap"}, {"request_path": "/p?x=1=1"}, {"user_agent": "nikto", "request_path": "/?q=<script>"}, {}])
        lag = pick.choice([1, 1, 5, 7000, 7200, 7201, -300, -301])
        rows.append((seconds + lag, pick.randrange(partitions), record(at(seconds), source_ip=f"10.0.0.{pick.randint(1, 3)}", **kind)))
    rows.sort(key=lambda r: r[0])
    frame = messages(spark, [r[2] for r in rows]).collect()
    offsets = Counter()
    out = []
    for (arrival, partition, _), m in zip(rows, frame):
        out.append((m.key, m.value, m.topic, partition, offsets[partition], T0 + dt.timedelta(seconds=arrival), 0))
        offsets[partition] += 1
    return out


def _land(spark, folder, rows):
    from logwarden.schemas import MESSAGE_SCHEMA

    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(("follow_up", "plain"), KINDS)
def test_cuts_and_restarts_change_nothing(spark, tmp_path, follow_up, plain):
    rows = _traffic(spark)
    one_first = sorted(rows, key=lambda r: r[3])
    for number, (order, size) in enumerate([(rows, 60), (one_first, 120)]):
        folder, root = str(tmp_path / f"in{number}"), str(tmp_path / f"out{number}")
        early = 0
        for start in range(0, len(order), size):
            _land(spark, folder, order[start : start + size] + order[start : start + 3])
            last = start + size >= len(order)
            run_follow_up(spark, landed_stream(spark, folder), root, follow_up, drain=last, topic_partitions=2)
            early = early or (not last and follow_up_results(spark, root, follow_up).count())
        want = plain(tolerant_log(spark.read.parquet(folder), with_broker_time=True))
        assert rows_of(follow_up_results(spark, root, follow_up)) == want and want
        assert early or number == 1, "nothing was reported before the end"


def test_quiet_partition_is_not_waited_for(spark, tmp_path):
    """A partition that went quiet holds nothing up; what it brings too late is set aside."""
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    follow_up = Sessions()

    def land(partition, offset, seconds, arrival, **fields):
        m = messages(spark, [record(at(seconds), **fields)]).first()
        _land(spark, folder, [(m.key, m.value, m.topic, partition, offset, T0 + dt.timedelta(seconds=arrival), 0)])

    def run(**options):
        run_follow_up(spark, landed_stream(spark, folder), root, follow_up, idle_seconds=3600, **options)
        return sorted(r.records for r in follow_up_results(spark, root, follow_up).collect())

    land(1, 0, 0, 1)
    land(0, 0, 10, 11, user_agent="nikto")
    assert run() == []
    land(0, 1, 86_400, 86_401)
    assert run() == [1]
    land(1, 1, 20, 60, user_agent="nikto")
    assert run(drain=True) == [1]
    late = spark.read.parquet(f"{root}/late").collect()
    assert [(r.partition, r.offset) for r in late] == [(1, 1)]

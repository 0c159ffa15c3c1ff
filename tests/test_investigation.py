"""Follow-up queries against plain loops over made-up logs and over the given tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from logwarden.functions.encoding import percent_decoded
from logwarden.operators import detect, investigate
from logwarden.operators.asof import nearest_before
from logwarden.plans import investigation
from logwarden.plans.tables import Tables
from logwarden.sources.messages import tolerant_log

from .helpers import T0, at, messages, record


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def given_log(spark, given):
    return Tables(spark, given).tolerant().persist()


@pytest.mark.parametrize(("after", "within"), [(False, None), (False, 40), (True, None), (True, 40)])
def test_nearest_rows(spark, after, within):
    """Ties, equal times, NULL keys and neighbours some buckets away."""
    pick = random.Random(4)
    time = lambda: T0 + dt.timedelta(seconds=pick.randint(0, 300))
    key = lambda: pick.choice(["a", "b", "b", "b", None])
    rows = [(key(), time(), i) for i in range(150)]
    others = [(key(), time(), pick.randint(0, 2), i) for i in range(60)]
    found = nearest_before(
        spark.createDataFrame(rows, "k string, at timestamp, i int"),
        spark.createDataFrame(others, "k string, at timestamp, partition int, offset long"),
        ("k",), within, after, bucket_seconds=10,
    )
    got = {r.i: r.found and (r.found.partition, r.found.offset) for r in found.collect()}
    want = {}
    for k, t, i in rows:
        near = [(abs(o[1] - t), o[2], o[3]) for o in others if k is not None and o[0] == k and (o[1] >= t if after else o[1] < t)]
        near = [n for n in near if within is None or n[0] <= dt.timedelta(seconds=within)]
        want[i] = min(near)[1:] if near else None
    assert got == want


def test_breakthroughs_match_a_loop(spark, given, given_log):
    log = given_log.select("source_ip", "dest_ip", "timestamp", "action", "partition", "offset", "request_path").collect()
    allowed = defaultdict(list)
    for r in log:
        if r.action == "allowed":
            allowed[r.source_ip, r.dest_ip].append((r.timestamp, r.partition, r.offset, r.request_path))
    want = set()
    for a in detect.brute_force_alerts(given_log).collect():
        later = [x for x in allowed[a.source_ip, a.dest_ip] if x[0] >= a.last_seen]
        if a.source_ip is not None and a.dest_ip is not None and later:
            t, partition, offset, path = min(later, key=lambda x: x[:3])
            delay = int((t - a.last_seen).total_seconds())
            want.add((a.source_ip, a.dest_ip, a.window_start, a.attempts, a.last_seen, t, delay, partition, offset, path))
    rows = investigation.brute_force_breakthroughs(spark, given).collect()
    assert Counter(map(tuple, rows)) == Counter(want)


def test_evidence_adds_up_to_the_alerts(spark, given, given_log):
    rows = investigation.alert_evidence_records(spark, given).collect()
    assert len({(r.alert_type, r.partition, r.offset) for r in rows}) == len(rows)
    sums, key = defaultdict(list), ("detector", "alert_type", "source_ip", "dest_ip", "window_start")
    for r in rows:
        signature = r.detector == "pattern"
        sums[(*[r[k] for k in key], r.partition if signature else None, r.offset if signature else None)].append(r.amount)
    alerts = {(*[r[k] for k in key], r.partition, r.offset): r.amount for r in detect.all_alerts(given_log).collect()}
    assert {k: None if k[0] == "pattern" else min(sum(v), 2**63 - 1) for k, v in sums.items()} == alerts


def test_evidence_of_unknown_addresses(spark):
    log = tolerant_log(messages(spark, [record(at(i), action="blocked", source_ip=None, dest_ip=None, bytes_transferred=b) for i, b in enumerate(["9000000", "-5", "x", "9000000", "1"])]))
    rows = investigate.alert_evidence(log).collect()
    assert Counter((r.detector, r.amount) for r in rows) == {("brute_force", 1): 5, ("volume", 9000000): 2, ("volume", -5): 1, ("volume", 1): 1}


def test_percent_decoding(spark):
    pick = random.Random(2)
    texts = ["".join(pick.choices(["%", "2", "5", "4", "1", "e", "F", "%2F", "%25", "%C3%A9", "é", "+", "%0", "%00"], k=12)) for _ in range(500)] + ["", None]
    plain = lambda t: t and re.sub("%([0-7][0-9A-Fa-f])", lambda m: chr(int(m[1], 16)), t)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", percent_decoded(F.col("t")).alias("d")).collect()
    assert all(r.d == plain(r.t) for r in rows)


def test_encoding_never_hides_an_attack(spark):
    paths = ["/a?q=<script>x</script>", "/../../etc/passwd", "/p?id=1 or 1=1", "/p?q=select a from b", "/index.html", "/x?u=javascript:f()"]
    escape = lambda p: "".join(f"%{ord(c):02X}" for c in p)
    variants = [v for p in paths for v in (p, quote(p), escape(p), escape(escape(p)), p.upper(), quote(p.upper(), safe=""))]
    log = tolerant_log(messages(spark, [record(request_path=v) for v in variants]))
    types = defaultdict(set)
    for r in [*detect.signature_alerts(log).collect(), *investigate.evasive_requests(log).collect()]:
        assert r.alert_type not in types[r.offset], "reported twice"
        types[r.offset].add(r.alert_type)
    for i in range(0, len(variants), 6):
        assert all(types[i] <= types[i + k] for k in range(6)), variants[i]
    assert types[0] >= {"XSS_PATTERNS"} and not types[24]


def test_sequences_match_a_loop(spark, given, given_log):
    log = given_log.filter("source_ip IS NOT NULL")
    events = defaultdict(lambda: defaultdict(list))
    for r in detect.signature_alerts(log).collect():
        events[r.alert_type][r.source_ip].append((r.first_seen, -r.partition, -r.offset))
    day = dt.timedelta(days=1)
    before = lambda found, t: max((x for x in found if t - day <= x[0] < t), default=None)
    want = set()
    for v in detect.volume_alerts(log).collect():
        scans = events["tool_based_attack"][v.source_ip]
        ready = [x for x in events["SQL_INJECTION"][v.source_ip] if before(scans, x[0])]
        if injection := before(ready, v.window_start):
            scan = before(scans, injection[0])
            want.add((v.source_ip, v.window_start, v.volume_transferred, -injection[1], -injection[2], injection[0], -scan[1], -scan[2], scan[0]))
    rows = investigation.attack_sequences(spark, given).collect()
    assert Counter(map(tuple, rows)) == Counter(want)


def test_sequence_limits(spark):
    """One second too late or at the same time breaks a sequence."""
    day = 86_400
    scan = lambda s, t: record(at(t), source_ip=s, user_agent="sqlmap/1.7")
    inject = lambda s, t: record(at(t), source_ip=s, request_path="/p?x=1=1")
    send = lambda s, t: record(at(t), source_ip=s, bytes_transferred="20000000")
    rows = [scan("a", 0), inject("a", day), send("a", 2 * day), scan("b", 0), inject("b", day + 1), send("b", day + 10), scan("c", 5), inject("c", 5), send("c", 20)]
    found = investigate.attack_sequences(tolerant_log(messages(spark, rows))).collect()
    assert [r.source_ip for r in found] == ["a"]


def test_busy_ranges(spark, given, given_log):
    from logwarden.functions.addresses import normalize_ip

    counts = Counter(r[0] for r in given_log.select(normalize_ip(F.col("source_ip"))).collect() if r[0] and "." in r[0])
    total, want, explained = sum(counts.values()), {}, set()
    for length in (24, 16, 8):
        ranges = defaultdict(lambda: [0, 0, []])
        for ip, n in counts.items():
            block = ranges[".".join(ip.split(".")[: length // 8] + ["0"] * (4 - length // 8)) + f"/{length}"]
            block[0] += n
            if ip not in explained:
                block[1] += n
                block[2].append(ip)
        for name, (records, left, ips) in ranges.items():
            if left / total >= 0.01:
                want[name] = (length, records, left, left / total)
                explained.update(ips)
    rows = investigation.busy_address_ranges(spark, given).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want and sum(r.share for r in rows) <= 1 + 1e-9

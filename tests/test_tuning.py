"""Threshold curve, missed terms, late corrections and merged addresses against plain loops."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logwarden.functions.addresses import normalize_ip
from logwarden.functions.parsing import bytes_to_long
from logwarden.operators import detect, scoring
from logwarden.plans import history, scores, tuning
from logwarden.plans.tables import Tables
from logwarden.schemas import COUNTERS_SCHEMA, PROFILES_SCHEMA
from logwarden.streaming.jobs import corrected_windows, on_time

FLAGGED = ("malicious", "suspicious")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def log(spark, given):
    return Tables(spark, given).tolerant(with_broker_time=True).persist()


def test_threshold_curve(spark, given, log):
    groups = defaultdict(lambda: [0, False])
    for r in log.withColumn("b", bytes_to_long(F.col("bytes_transferred"))).collect():
        t = int((r.timestamp.replace(tzinfo=None) - r.timestamp.replace(tzinfo=None, year=1970, month=1, day=1, hour=0, minute=0, second=0)).total_seconds())
        day = r.timestamp.toordinal() * 86_400 + t % 86_400
        if r.action == "blocked":
            g = groups["brute_force", r.source_ip, r.dest_ip, day // 60]
            g[0] += 1
            g[1] |= r.threat_label in FLAGGED
        g = groups["volume", r.source_ip, None, day // 10]
        g[0] += r.b or 0
        g[1] |= r.threat_label in FLAGGED
    levels = defaultdict(list)
    for (detector, source, _, _), (amount, flagged) in groups.items():
        level = amount if detector == "brute_force" else min(amount, 2**63 - 1) >> 20
        if level >= 1:
            levels[detector].append((level, flagged, source))
    want = {}
    for detector, found in levels.items():
        for level in {g[0] for g in found}:
            above = [g for g in found if g[0] >= level]
            flagged = sum(g[1] for g in above)
            want[detector, level] = (len(above), flagged, len({g[2] for g in above} - {None}), flagged / len(above))
    rows = tuning.detection_threshold_curve(spark, given).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    at_least = lambda detector, least: min((r for r in rows if r.detector == detector and r.threshold >= least), key=lambda r: r.threshold).alerts
    assert at_least("brute_force", 5) == detect.brute_force_alerts(log).count() and at_least("volume", 10) == detect.volume_alerts(log).count()


def test_missed_terms(spark, given, log):
    caught = {(r.partition, r.offset) for r in detect.signature_alerts(log).collect()}
    records = [r for r in log.collect() if (r.partition, r.offset) not in caught and r.threat_label in (*FLAGGED, "benign")]
    counts = defaultdict(lambda: [0, 0])
    for r in records:
        for field in ("request_path", "user_agent"):
            for word in {w.lower() for w in re.findall("[A-Za-z]{3,}", re.sub("%[0-9A-Fa-f]{2}", " ", r[field] or ""))}:
                counts[field, word][0] += 1
                counts[field, word][1] += r.threat_label in FLAGGED
    flagged = sum(r.threat_label in FLAGGED for r in records)
    want = {k: (n, f, f / n / (flagged / len(records))) for k, (n, f) in counts.items() if n >= 5 and f * len(records) >= 2 * n * flagged}
    rows = tuning.missed_attack_terms(spark, given).collect()
    assert {tuple(r[:2]): (r.records, r.flagged, pytest.approx(r.lift)) for r in rows} == want


def test_late_corrections(spark, given, log):
    faults = F.unix_micros("broker_time") - F.unix_micros("timestamp") < -300_000_000
    windowed = lambda rows: {tuple(r[k] for k in ("alert_type", "source_ip", "dest_ip", "window_start")): r.amount for r in detect.all_alerts(rows).filter("detector != 'pattern'").collect()}
    issued, amounts = windowed(on_time(log)), windowed(log.filter(~faults))
    rows = history.late_alert_correction_job(spark, given).collect()
    assert len(rows) == len(issued.keys() | amounts.keys())
    for r in rows:
        before, after = issued.get(tuple(r[:4])), amounts.get(tuple(r[:4]))
        status = "added" if before is None else "withdrawn" if after is None else "unchanged" if before == after else "changed"
        assert (r.issued_amount, r.amount, r.status) == (before, after, status)
    # Without late records nothing is left to correct.
    assert {r.status for r in corrected_windows(on_time(log)).collect()} == {"unchanged"}


def test_merged_addresses(spark, given):
    counters, profiles = scores._upserted(spark, given)
    forms = defaultdict(set)
    for table in (counters, profiles):
        for r in table.select("ip_source", normalize_ip(F.col("ip_source")).alias("n")).collect():
            forms[r.n or r.ip_source].add(r.ip_source)
    points = {r.ip_source: (r.threat_score, r.alert_count) for r in counters.collect()}
    types = {r.ip_source: set(r.attack_types or []) for r in profiles.collect()}
    rows = scores.source_address_merge_job(spark, given).collect()
    assert Counter(r.ip_source for r in rows) == Counter(forms.keys())
    for r in rows:
        merged = forms[r.ip_source]
        sums = tuple(sum(points.get(f, (0, 0))[i] for f in merged) for i in (0, 1))
        assert (r.written_forms, r.threat_score, r.alert_count) == (len(merged), *sums)
        assert (r.attack_types or []) == sorted(set().union(*(types.get(f, set()) for f in merged))) and r.attack_types != []


def test_merging_again_changes_nothing(spark):
    counters = spark.createDataFrame([("10.0.0.1", 5, 1), (" 10.0.0.01", 7, 2), ("", 1, 1), ("2001:DB8::1", 3, 1)], COUNTERS_SCHEMA)
    profiles = spark.createDataFrame([("2001:db8:0::1", None, ["XSS_PATTERNS"]), ("", None, None)], PROFILES_SCHEMA)
    merged, _ = scoring.merge_addresses(counters, profiles)
    row = lambda r: (r.ip_source, r.threat_score, r.alert_count, r.attack_types)
    once = sorted(map(row, merged.collect()))
    assert once == [("", 1, 1, None), ("10.0.0.1", 12, 3, None), ("2001:db8::1", 3, 1, ["XSS_PATTERNS"])]
    again, _ = scoring.merge_addresses(merged.select("ip_source", "threat_score", "alert_count"), merged.select("ip_source", "last_seen", "attack_types"))
    assert sorted(map(row, again.collect())) == once

"""Scores, per-source merges and their replay laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logwarden.functions.identity import stable_id
from logwarden.operators import detect, scoring
from logwarden.schemas import COUNTERS_SCHEMA, PROFILES_SCHEMA
from logwarden.sources.messages import tolerant_log

from .helpers import at, messages, record


def test_one_source_scores_brute_force_and_four_signatures(spark):
    # One brute-force burst plus one record raising all four signature families.
    recs = [record(at(5), action="blocked") for _ in range(5)]
    recs.append(record(at(6), user_agent="sqlmap/1.7", request_path="/f/../<script>x</script>--"))
    alerts = detect.all_alerts(tolerant_log(messages(spark, recs)))
    [counters] = scoring.threat_counters(alerts).collect()
    [profile] = scoring.threat_metadata(alerts).collect()
    assert (counters["threat_score"], counters["alert_count"]) == (55, 5)
    assert profile["attack_types"] == sorted(
        ["PATH_TRAVERSAL", "SQL_INJECTION", "XSS_PATTERNS", "brute force", "tool_based_attack"]
    )


def test_alert_ids_are_stable_and_distinct(spark):
    recs = [record(at(1), request_path="/q?s=drop table t")] * 3
    log = tolerant_log(messages(spark, recs))
    first = [r["alert_id"] for r in scoring.alert_records(detect.all_alerts(log)).collect()]
    again = [r["alert_id"] for r in scoring.alert_records(detect.all_alerts(log)).collect()]
    assert len(set(first)) == 3 and sorted(first) == sorted(again)


def test_merges_add_new_sources_and_keep_old_rows(spark):
    t = dt.datetime(2026, 2, 1)
    stored_c = spark.createDataFrame([("a", 10, 1), ("b", 5, 1)], COUNTERS_SCHEMA)
    new_c = spark.createDataFrame([("b", 20, 2), ("c", 2, 1)], COUNTERS_SCHEMA)
    merged = {r["ip_source"]: (r["threat_score"], r["alert_count"])
              for r in scoring.merge_counters(stored_c, new_c).collect()}
    assert merged == {"a": (10, 1), "b": (25, 3), "c": (2, 1)}
    stored_p = spark.createDataFrame([("a", t, ["x"]), ("b", t, None)], PROFILES_SCHEMA)
    new_p = spark.createDataFrame([("b", t + dt.timedelta(days=1), ["y", "x"])], PROFILES_SCHEMA)
    profiles = {r["ip_source"]: (r["last_seen"], r["attack_types"])
                for r in scoring.merge_profiles(stored_p, new_p).collect()}
    assert profiles["a"] == (t, ["x"])
    assert profiles["b"] == (t + dt.timedelta(days=1), ["x", "y"])


def test_unknown_severity_is_reported_not_scored(spark):
    log = spark.createDataFrame(
        [("1", "a", "x", "high", dt.datetime(2026, 1, 1)), ("2", "a", "x", "Low", dt.datetime(2026, 1, 1))],
        "alert_id string, ip_source string, attack_type string, severity string, detected_at timestamp",
    )
    points = {r["alert_id"]: r["points"] for r in scoring.severity_score(log).collect()}
    assert points == {"1": 10, "2": None}
    with pytest.raises(ValueError, match="Low"):
        scoring.validate_severities(log)


def test_alert_ids_do_not_depend_on_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    ids = set()
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            ids.add(spark.range(1).select(stable_id(F.timestamp_micros(F.lit(1_772_409_605_000_001)))).first()[0])
        finally:
            spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(ids) == 1

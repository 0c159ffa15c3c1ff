"""Costly steps run once per record, and only what is needed of a record is shuffled."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from logwarden.config import SIGNATURE_FAMILIES
from logwarden.functions.parsing import capped_long_sum, capped_window_sum, clean_time_text, parse_time_strict, parse_time_tolerant
from logwarden.functions.signatures import family_matches
from logwarden.operators import detect
from logwarden.plans import cleaning, detection, investigation, reports
from logwarden.plans.tables import Tables
from logwarden.sources.messages import dedup_messages, judged_messages, matched_log, rejected_messages, tolerant_log

from .helpers import at, messages, record


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _stored(spark, tmp_path, records) -> str:
    messages(spark, records).write.parquet(f"{tmp_path}/log_messages.parquet")
    return str(tmp_path)


def test_rejected_messages_parse_each_payload_once(spark):
    rejected = rejected_messages(messages(spark, [record(at(1)), None, "{", record("soon")]))
    assert _plan(rejected).count("from_json(") == 1
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_timestamp", "malformed", "null_payload"]


def test_cleaning_parses_each_time_once(spark):
    log = tolerant_log(messages(spark, [record(at(1)), record("soon")]))
    assert len(re.findall(r"gettimestamp\(|try_to_timestamp\(", _plan(log))) == 1
    assert log.count() == 1


def test_hidden_attacks_are_found_before_the_shuffle(spark, tmp_path):
    folder = _stored(spark, tmp_path, [record(at(1), request_path="/a?q=%3CSCRIPT%3E"), record(at(2))])
    alerts = investigation.evasive_request_alerts(spark, folder)
    plan = _plan(alerts)
    assert 0 <= plan.index("Aggregate") < plan.index("Generate")
    assert [r["alert_type"] for r in alerts.collect()] == ["XSS_PATTERNS"]


def test_retries_are_chained_by_digest(spark, tmp_path):
    folder = _stored(spark, tmp_path, [record(at(1)), record(at(1)), record(at(2))])
    kept = cleaning.producer_retry_dedup(spark, folder)
    keys = re.findall(r"windowspecdefinition\((\w+)#", _plan(kept))
    assert keys and set(keys) == {"payload"}
    assert sorted(r["offset"] for r in kept.collect()) == [0, 2]


# Requests made up for the tests, with an attack in all but the first.
_REQUESTS = [record(at(1)), record(at(2), request_path="/a?id=1=1"), record(at(3), user_agent="sqlmap/1.8", request_path="/../x")]


def test_alerts_need_no_searched_texts(spark, tmp_path):
    tables = Tables(spark, _stored(spark, tmp_path, _REQUESTS + [record(at(60 + n), action="blocked") for n in range(6)]))
    matched = tables.shared_matched()
    assert not {"user_agent", "request_path"} & set(matched.columns)
    found, expected = (sorted(map(str, detect.all_alerts(log).collect())) for log in (matched, tables.shared_tolerant()))
    assert found == expected and len(found) == 4


def test_attack_sequences_read_no_searched_texts(spark, tmp_path):
    sequences = investigation.attack_sequences(spark, _stored(spark, tmp_path, _REQUESTS))
    assert "request_path" not in _plan(sequences)


def test_attack_sessions_parse_the_topic_once(spark, tmp_path):
    sessions = reports.source_attack_sessions(spark, _stored(spark, tmp_path, _REQUESTS))
    assert "from_json(" not in _plan(sessions)
    assert [(r["records"], r["alerts"]) for r in sessions.collect()] == [(2, 3)]


def test_single_rules_are_searched_only_where_a_family_matches(spark, tmp_path):
    log = Tables(spark, _stored(spark, tmp_path, _REQUESTS)).tolerant()
    found = log.orderBy("offset").select(detection._rules_found([F.lit(1)]).alias("found")).collect()
    assert [r["found"] for r in found] == [None, [1], [1]]


def test_records_and_rejected_messages_come_from_one_parse(spark):
    landed = messages(spark, [record(at(1)), None, "{", record("soon")])
    judged = judged_messages(landed)
    assert _plan(judged).count("from_json(") == 1
    columns = ("partition", "offset", "reason", "value")
    rejected = judged.filter("reason IS NOT NULL").select(*columns)
    assert sorted(map(str, rejected.collect())) == sorted(map(str, rejected_messages(landed).select(*columns).collect()))
    assert judged.count() == 4


def test_copies_are_compared_by_offset_first(spark):
    landed = messages(spark, [record(at(1)), record(at(2))])
    kept = dedup_messages(landed.unionByName(landed))
    assert "Sort [offset#" in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["offset"] for r in kept.collect()) == [0, 1]


def test_times_are_cleaned_only_where_needed(spark):
    times = ["2026-03-02T00:00:01", "[2026-03-02T00:00:02]", " 2026-03-02T00:00:03Z", "2026-03-02t00:00:04", "2026-03-02 T0:00:05",
             "2026-03-0\u0662T00:00:06", "20260-3-02T00:00:07", "2026-03-02T00:00:0x", "+026-03-02T00:00:09", "", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    parsed = df.select(parse_time_tolerant(F.col("t")).alias("parsed"), parse_time_strict(clean_time_text(F.col("t"))).alias("cleaned"))
    assert re.search(r"CASE WHEN .* ELSE regexp_replace", _plan(df.select(parse_time_tolerant(F.col("t")))))
    rows = parsed.collect()
    assert [r["parsed"] for r in rows] == [r["cleaned"] for r in rows]
    assert [r["parsed"] is not None for r in rows] == [True] * 3 + [False] * 8


def test_rules_with_a_common_part_are_skipped_together(spark):
    traversal = next(f for f in SIGNATURE_FAMILIES if f.name == "traversal")
    df = spark.createDataFrame([("/a/b",), ("/a/../b",), ("/..%5cb",), ("/a..b",), (None,)], "request_path string")
    found = df.select(family_matches(traversal).alias("found"))
    assert re.search(r"contains\(request_path#?\w*, \.\.\)", found._jdf.queryExecution().analyzed().toString(), re.I)
    assert [r["found"] for r in found.collect()] == [False, True, True, False, False]


def test_copies_of_matched_records_are_removed_as_one_column(spark):
    landed = messages(spark, _REQUESTS)
    log = matched_log(landed.unionByName(landed), detect.matching_types(SIGNATURE_FAMILIES), "source_ip", "timestamp", "partition", "offset")
    assert log.columns == ["source_ip", "timestamp", "partition", "offset", "matched"]
    assert set(re.findall(r"first\((\w+)", _plan(log))) == {"_record"}
    found = {r["offset"]: r["matched"] for r in log.collect()}
    assert log.count() == 3 and found == {0: [], 1: ["SQL_INJECTION"], 2: ["tool_based_attack", "PATH_TRAVERSAL"]}


def test_volumes_are_added_up_without_decimals(spark):
    top, low = 2**63 - 1, -(2**63)
    groups = [[1, 2, None], [-1], [-1, 2**32], [top], [low], [top, 1], [low, -1], [top, top, low, low], [top, top, low], [low, low, top, 5], [None], [2**32 - 1, 1], [top] * 9 + [low] * 9]
    df = spark.createDataFrame([(i, v) for i, group in enumerate(groups) for v in group], "i int, v bigint")
    sums = df.groupBy("i").agg(capped_window_sum(F.col("v")).alias("fast"), capped_long_sum(F.col("v")).alias("exact"))
    assert re.findall(r"sum\(cast\(v#\d+L? as decimal", _plan(sums.select("fast"))) == []
    expected = [None if set(g) == {None} else max(low, min(top, sum(v for v in g if v is not None))) for g in groups]
    rows = sums.orderBy("i").collect()
    assert [r["fast"] for r in rows] == [r["exact"] for r in rows] == expected
    log = tolerant_log(messages(spark, [record(at(1), bytes_transferred=str(2**24)), record(at(2), bytes_transferred="-1")]))
    alerts = detect.volume_alerts(log)
    assert "decimal(38,0)))" not in _plan(alerts) and [r["volume_transferred"] for r in alerts.collect()] == [2**24 - 1]

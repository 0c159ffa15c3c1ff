"""History, file detection and traffic summaries against plain loops and their own laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logwarden.config import LOG_FIELDS
from logwarden.functions.parsing import bytes_to_long, parse_time_tolerant
from logwarden.operators import detect
from logwarden.operators.history import log_history
from logwarden.operators.rollups import ROLLUP_SCHEMA, store_rollup, traffic_between, traffic_per_span
from logwarden.plans import history
from logwarden.plans.tables import Tables
from logwarden.schemas import LOG_LINE_SCHEMA
from logwarden.sources.csv_logs import ingest_csv_lines
from logwarden.sources.messages import dedup_messages, parse_messages, tolerant_log

from .helpers import at, messages, record


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request, data_root):
    return f"{data_root}/{request.param}"


def test_history_holds_messages_and_unpublished_lines(spark, given):
    tables = Tables(spark, given)
    parsed = dedup_messages(parse_messages(tables.messages())).collect()
    published = {tuple(r[name] for name in LOG_FIELDS) for r in parsed}
    files = ingest_csv_lines(tables.log_lines())
    timed = files.withColumn("t", parse_time_tolerant(F.col("timestamp"))).withColumn("b", bytes_to_long(F.col("bytes_transferred")))
    want = Counter((r.file_name, r.line_no, r.t, r.b, r.user_agent) for r in timed.filter("t IS NOT NULL").collect() if tuple(r[n] for n in LOG_FIELDS) not in published)
    rows = history.log_history_job(spark, given).collect()
    assert Counter((r.file_name, r.line_no, r.event_time, r.bytes, r.user_agent) for r in rows if r.origin == "file") == want
    log = tables.tolerant().withColumn("b", bytes_to_long(F.col("bytes_transferred"))).collect()
    topic = Counter((r.partition, r.offset, r.event_time, r.bytes, r.source_ip) for r in rows if r.origin == "topic")
    assert topic == Counter((r.partition, r.offset, r.timestamp, r.b, r.source_ip) for r in log)
    assert all(r.event_date == r.event_time.date() for r in rows)


def test_second_run_and_later_publishing(spark, tmp_path, monkeypatch):
    """A second run adds nothing, and published lines leave the history as file records."""
    lines = [",".join(LOG_FIELDS)] + [",".join(record(at(i), source_ip=f"10.0.0.{i}").values()) for i in range(4)]
    table = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)], LOG_LINE_SCHEMA)

    class Given:
        published = 2
        messages = lambda self: messages(spark, [record(at(i), source_ip=f"10.0.0.{i}") for i in range(self.published)] + ["{oops"])
        log_lines = lambda self: table

    given = Given()
    for published, origins in ((2, {"topic": 2, "file": 2}), (2, {"topic": 2, "file": 2}), (4, {"topic": 4})):
        given.published = published
        history.run_history(spark, given, str(tmp_path / "history"))
        rows = spark.read.parquet(str(tmp_path / "history/history")).collect()
        assert Counter(r.origin for r in rows) == origins
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "history/rejected_messages")).collect()] == ["malformed"]


def test_missing_fields_are_not_empty_ones(spark):
    schema = ", ".join(f"{name} string" for name in LOG_FIELDS)
    row = record(user_agent=None)
    sent = spark.createDataFrame([(0, 0, *row.values())], f"partition int, offset bigint, {schema}")
    files = spark.createDataFrame([("a", 2, *row.values()), ("a", 3, *(row | {"user_agent": ""}).values())], f"file_name string, line_no bigint, {schema}")
    assert sorted((r.origin, r.line_no) for r in log_history(sent, files).collect()) == [("file", 3), ("topic", None)]


def test_detection_over_files(spark, given):
    """The same alerts as if every line had been a message, whichever file it is in."""
    records = ingest_csv_lines(Tables(spark, given).log_lines())
    log = records.withColumn("timestamp", parse_time_tolerant(F.col("timestamp"))).filter("timestamp IS NOT NULL")
    numbered = log.withColumn("partition", (F.crc32("file_name") % 1_000_000).cast("int")).withColumn("offset", F.col("line_no"))
    key = lambda r, names: tuple(r[n] for n in names)
    common = ("detector", "alert_type", "severity", "source_ip", "dest_ip", "window_start", "amount")
    want = Counter((*key(r, common), r.offset) for r in detect.all_alerts(numbered).collect())
    rows = history.csv_file_detection_job(spark, given).collect()
    assert Counter((*key(r, common), r.line_no) for r in rows) == want and want
    assert all((r.file_name is None) == (r.detector != "pattern") for r in rows)


def _check_spans(log, rows):
    groups = defaultdict(list)
    for r in log.select("dest_ip", "timestamp", "source_ip", bytes_to_long(F.col("bytes_transferred")).alias("b")).collect():
        if r.dest_ip is not None:
            day = r.timestamp.date()
            groups[r.dest_ip, "day", day].append(r)
            groups[r.dest_ip, "week", day - dt.timedelta(days=day.weekday())].append(r)
    assert len(rows) == len(groups)
    for row in rows:
        records = groups[row.dest_ip, row.span, row.span_start]
        sizes = sorted(r.b for r in records if r.b is not None)
        sources = len({r.source_ip for r in records} - {None})
        assert (row.records, row.n) == (len(records), len(sizes))
        assert abs(row.est_sources - sources) <= 0.05 * sources
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            if not sizes:
                assert v is None
                continue
            assert v in sizes
            assert sum(s < v for s in sizes) <= (q + 0.01) * len(sizes) and sum(s <= v for s in sizes) >= (q - 0.01) * len(sizes)


def test_traffic_summaries(spark, given):
    _check_spans(Tables(spark, given).tolerant(), history.traffic_rollup_job(spark, given).collect())


def test_pieces_in_any_order_and_twice(spark, data_root, tmp_path):
    log = Tables(spark, f"{data_root}/sf0.01").tolerant().persist()
    path = str(tmp_path / "rollup")
    for piece in (2, 0, 1, 2):
        store_rollup(log.filter(F.col("offset") % 3 == piece), path, str(piece))
    rollup = spark.read.schema(ROLLUP_SCHEMA).parquet(path)
    _check_spans(log, traffic_per_span(rollup).collect())
    start, end = dt.datetime(2026, 3, 3, 5), dt.datetime(2026, 3, 3, 9)
    hours = log.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)) & F.col("dest_ip").isNotNull())
    assert {r.dest_ip: r.records for r in traffic_between(rollup, start, end).collect()} == {r.dest_ip: r["count"] for r in hours.groupBy("dest_ip").count().collect()}


def test_host_without_sizes_or_sources(spark, tmp_path):
    log = tolerant_log(messages(spark, [record(at(i), source_ip=None, bytes_transferred="n/a") for i in range(3)]))
    store_rollup(log, str(tmp_path / "r"), "a")
    row = traffic_per_span(spark.read.schema(ROLLUP_SCHEMA).parquet(str(tmp_path / "r"))).filter("span = 'day'").first()
    assert (row.records, row.est_sources, row.n, row.p50, row.p99) == (3, 0.0, 0, None, None)

"""Streaming jobs on files landed one per micro-batch: split bursts, late rows, restarts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logwarden.plans import streams
from logwarden.plans.tables import Tables
from logwarden.schemas import COUNTERS_SCHEMA, PROFILES_SCHEMA
from logwarden.sources.messages import tolerant_log
from logwarden.sources.topic import landed_partitions, landed_stream
from logwarden.streaming import jobs

from .helpers import at, messages, record


def _land(spark, folder, recs, lag, first_offset, partition=0):
    df = messages(spark, recs, arrival_lag_seconds=lag, partition=partition)
    df = df.selectExpr("key", "value", "topic", "partition", f"offset + {first_offset} as offset",
                       "timestamp", "timestamp_type")
    df.coalesce(1).write.mode("append").parquet(folder)


def _blocked(n, t, **kw):
    return [record(at(t), action="blocked", **kw) for _ in range(n)]


@pytest.fixture()
def landing(spark, tmp_path):
    """Three landed files: a burst split 3 + 3 across arrival batches, a second pair's
    5 + 5, and rows arriving three hours after their event time (late)."""
    folder = str(tmp_path / "landing")
    _land(spark, folder, _blocked(3, 10) + _blocked(5, 12, source_ip="10.0.0.9"), 1, 0)
    _land(spark, folder, _blocked(3, 20) + _blocked(5, 25, source_ip="10.0.0.9"), 1, 100)
    _land(spark, folder, _blocked(5, 30, source_ip="10.0.0.7"), 3 * 3600, 200)
    return folder


def _stream(spark, folder):
    return landed_stream(spark, folder, max_files_per_trigger=1)


def _alerts(spark, paths):
    return spark.read.parquet(paths.alert_log)


def test_event_time_windows_add_up_across_batches(spark, landing, tmp_path):
    paths = jobs.JobPaths(str(tmp_path / "windows"))
    jobs.run_event_time_job(spark, _stream(spark, landing), paths, drain=True)
    got = sorted((r["source_ip"], r["amount"]) for r in spark.read.parquet(paths.windows).collect())
    # The split burst adds up to 6, the 5 + 5 pair to one alert of 10; late rows never count.
    assert got == [("10.0.0.1", 6), ("10.0.0.9", 10)]


def test_batch_scoped_job_alerts_per_arrival_batch(spark, landing, tmp_path):
    paths = jobs.JobPaths(str(tmp_path / "batch_scoped"))
    jobs.run_batch_scoped_job(spark, _stream(spark, landing), paths, drain=True)
    got = sorted((r["ip_source"], r["attack_type"]) for r in _alerts(spark, paths).collect())
    # 3 + 3 never reaches five within a batch; 5 + 5 alerts once per batch; the late rows
    # arrive in their own batch and alert there, as the micro-batch detector does.
    assert got == [("10.0.0.7", "brute force"), ("10.0.0.9", "brute force"), ("10.0.0.9", "brute force")]


def test_restart_and_replay_change_nothing(spark, landing, tmp_path):
    paths = jobs.JobPaths(str(tmp_path / "restart"))
    stored_c = spark.createDataFrame([("10.0.0.9", 100, 3)], COUNTERS_SCHEMA)
    stored_p = spark.createDataFrame([("10.0.0.9", dt.datetime(2026, 1, 1), ["cms_probe"])], PROFILES_SCHEMA)
    jobs.run_batch_scoped_job(spark, _stream(spark, landing), paths, drain=True)
    first = sorted(tuple(r) for r in _alerts(spark, paths).select("alert_id", "ip_source").collect())
    counters, profiles = jobs.finish_sources(spark, paths, stored_c, stored_p)
    c1 = sorted(tuple(r) for r in counters.collect())
    # Restart with no new files, then replay the last batch's write by hand.
    jobs.run_batch_scoped_job(spark, _stream(spark, landing), paths, drain=True)
    again = sorted(tuple(r) for r in _alerts(spark, paths).select("alert_id", "ip_source").collect())
    counters2, profiles2 = jobs.finish_sources(spark, paths, stored_c, stored_p)
    assert again == first
    assert sorted(tuple(r) for r in counters2.collect()) == c1
    assert dict((r[0], r[1:]) for r in c1)["10.0.0.9"] == (120, 5)
    types = {r["ip_source"]: r["attack_types"] for r in profiles2.collect()}
    assert types["10.0.0.9"] == ["brute force", "cms_probe"]


def test_stream_dedup_passes_each_message_once(spark, tmp_path):
    folder = str(tmp_path / "copies")
    recs = [record(at(i)) for i in range(4)]
    _land(spark, folder, recs, 1, 0)
    _land(spark, folder, recs[:2], 1, 0)  # the landing wrote two messages again
    out = str(tmp_path / "deduped")
    (
        jobs.dedup_stream(_stream(spark, folder))
        .writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True).start().awaitTermination()
    )
    assert sorted(r["offset"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3]


def test_backfill_twice_gives_the_same_tables(spark, data_root, tmp_path):
    tables = Tables(spark, f"{data_root}/sf0.001")
    paths = jobs.JobPaths(str(tmp_path / "backfill"))

    def snapshot():
        log = sorted(tuple(r) for r in streams.backfilled_alerts(spark, paths).collect())
        counters = sorted(tuple(r) for r in spark.read.parquet(paths.counters).collect())
        profiles = sorted(tuple(r) for r in spark.read.parquet(paths.profiles).collect())
        return log, counters, profiles

    streams.write_backfill(spark, tables.shared_tolerant(), tables, paths)
    first = snapshot()
    streams.write_backfill(spark, tables.shared_tolerant(), tables, paths)
    assert snapshot() == first and len(first[0]) > 0


def test_backfill_clears_dates_that_have_no_alerts_any_more(spark, data_root, tmp_path):
    tables, paths = Tables(spark, f"{data_root}/sf0.001"), jobs.JobPaths(str(tmp_path / "backfill"))
    quiet = [record("2026-03-02T10:00:00"), record("2026-03-03T10:00:00")]
    attack = [quiet[0] | {"user_agent": "nikto"}, quiet[1] | {"user_agent": "nikto"}]
    for records, dates in ((attack, {2, 3}), ([quiet[0], attack[1]], {3}), (quiet[:1], {3})):
        streams.write_backfill(spark, tolerant_log(messages(spark, records)), tables, paths)
        assert {r.detected_at.day for r in streams.backfilled_alerts(spark, paths).collect()} == dates


def test_snapshots_extend_with_new_batches_only(spark, tmp_path):
    folder = str(tmp_path / "incremental")
    paths = jobs.JobPaths(str(tmp_path / "incremental_job"))
    stored_c = spark.createDataFrame([("10.0.0.9", 100, 3)], COUNTERS_SCHEMA)
    stored_p = spark.createDataFrame([("10.0.0.9", dt.datetime(2026, 1, 1), None)], PROFILES_SCHEMA)
    _land(spark, folder, _blocked(5, 12, source_ip="10.0.0.9"), 1, 0)
    jobs.run_batch_scoped_job(spark, _stream(spark, folder), paths, drain=True)
    first, _ = jobs.finish_sources(spark, paths, stored_c, stored_p)
    assert [tuple(r) for r in first.collect()] == [("10.0.0.9", 110, 4)]
    _land(spark, folder, _blocked(5, 25, source_ip="10.0.0.9") + _blocked(5, 26, source_ip="10.0.0.8"), 1, 100)
    jobs.run_batch_scoped_job(spark, _stream(spark, folder), paths, drain=True)
    second, profiles = jobs.finish_sources(spark, paths, stored_c, stored_p)
    assert sorted(tuple(r) for r in second.collect()) == [("10.0.0.8", 10, 1), ("10.0.0.9", 120, 5)]
    assert {r["ip_source"]: r["attack_types"] for r in profiles.collect()}["10.0.0.9"] == ["brute force"]
    seqs = sorted(r["seq"] for r in spark.read.parquet(paths.manifest).select("seq").distinct().collect())
    assert seqs == [0, 1]


def test_input_cut_by_topic_partition_changes_nothing(spark, data_root, tmp_path):
    """One file per topic partition, one file per micro-batch: as if read at once."""
    source = spark.read.parquet(f"{data_root}/sf0.001/log_messages.parquet")
    whole, cut = str(tmp_path / "whole"), str(tmp_path / "cut")
    source.coalesce(1).write.parquet(whole)
    for number in sorted((r[0] for r in source.select("partition").distinct().collect()), reverse=True):
        source.filter(F.col("partition") == number).coalesce(1).write.mode("append").parquet(cut)
    ids = source.select("partition", "offset").distinct().count()
    found = []
    for folder in (whole, cut):
        out = str(tmp_path / "out" / folder[-3:])
        deduped = jobs.dedup_stream(_stream(spark, folder)).writeStream.format("parquet").option("path", out)
        deduped.option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start().awaitTermination()
        assert spark.read.parquet(out).count() == ids
        alerts = []
        for number, run in enumerate((jobs.run_batch_scoped_job, jobs.run_event_time_job)):
            paths = jobs.JobPaths(f"{out}-job{number}")
            run(spark, _stream(spark, folder), paths, drain=True, topic_partitions=64)
            alerts.append(sorted(r["alert_id"] for r in _alerts(spark, paths).collect()))
            assert len(set(alerts[-1])) == len(alerts[-1]) > 0
        found.append(alerts)
    assert found[0] == found[1]


def test_one_arrival_batch_in_two_files_gives_one_alert(spark, tmp_path):
    folder = str(tmp_path / "split")
    _land(spark, folder, _blocked(5, 10), 1, 0)
    _land(spark, folder, _blocked(5, 11), 1, 100)
    paths = jobs.JobPaths(str(tmp_path / "split_job"))
    jobs.run_batch_scoped_job(spark, _stream(spark, folder), paths, drain=True)
    assert [r["attack_type"] for r in _alerts(spark, paths).collect()] == ["brute force"]


def test_live_job_closes_windows_and_keeps_sources_current(spark, tmp_path):
    folder = str(tmp_path / "live")
    paths = jobs.JobPaths(str(tmp_path / "live_job"))
    stored = (
        spark.createDataFrame([("10.0.0.9", 100, 3)], COUNTERS_SCHEMA),
        spark.createDataFrame([], PROFILES_SCHEMA),
    )
    _land(spark, folder, _blocked(3, 10, source_ip="10.0.0.9"), 1, 0)
    live = jobs.run_event_time_job(
        spark, _stream(spark, folder), paths, processing_time="1 second", partitions=2, stored=stored,
        topic_partitions=1,
    )
    live.processAllAvailable()
    live.stop()
    assert spark.read.parquet(paths.windows).count() == 0
    _land(spark, folder, _blocked(3, 20, source_ip="10.0.0.9"), 1, 100)
    _land(spark, folder, [record(at(3 * 3600))], 1, 200)
    live = jobs.run_event_time_job(
        spark, _stream(spark, folder), paths, processing_time="1 second", stored=stored, topic_partitions=1
    )
    live.processAllAvailable()
    live.stop()
    # The last message's arrival shows that the burst's window is over.
    assert [r["amount"] for r in spark.read.parquet(paths.windows).collect()] == [6]
    counters, _ = jobs.finish_sources(spark, paths, *stored)
    assert [tuple(r) for r in counters.collect()] == [("10.0.0.9", 110, 4)]


def test_quiet_partition_does_not_stop_window_alerts(spark, tmp_path):
    """Six blocked attempts and a message a day later raise the alert although a partition went quiet."""
    folder, paths = str(tmp_path / "quiet"), jobs.JobPaths(str(tmp_path / "quiet_job"))
    run = lambda: jobs.run_event_time_job(spark, _stream(spark, folder), paths, idle_seconds=3600)
    _land(spark, folder, [record(at(0))], 1, 0, partition=1)
    _land(spark, folder, _blocked(6, 10), 1, 0)
    run()
    assert spark.read.parquet(paths.windows).count() == 0
    _land(spark, folder, [record(at(86_400))], 1, 100)
    run()
    assert [r["amount"] for r in spark.read.parquet(paths.windows).collect()] == [6]
    # What the quiet partition brings for closed windows is set aside, not lost.
    _land(spark, folder, _blocked(5, 20), 1, 100, partition=1)
    run()
    assert [r["amount"] for r in spark.read.parquet(paths.windows).collect()] == [6]
    assert spark.read.parquet(f"{paths.steps}/late").count() == 5


def test_resumed_job_keeps_alerts_of_partitions_read_later(spark, tmp_path):
    """One file per topic partition: the first one read is hours ahead of the burst in the other."""
    ahead = messages(spark, [record(at(0)), record(at(4 * 3600))], partition=0)
    burst = messages(spark, _blocked(5, 10, source_ip="10.0.0.9"), partition=1)
    for name, rows in (
        ("ip_counters", spark.createDataFrame([], COUNTERS_SCHEMA)),
        ("ip_profiles", spark.createDataFrame([], PROFILES_SCHEMA)),
        ("log_messages-0", ahead),
        ("log_messages-1", burst),
    ):
        pq.write_table(rows.toArrow(), tmp_path / f"{name}.parquet")
    found = streams.stream_resume(spark, str(tmp_path)).collect()
    assert [(r["ip_source"], r["attack_type"]) for r in found] == [("10.0.0.9", "brute force")]


def test_job_that_does_not_drain_needs_the_number_of_partitions(spark, landing, tmp_path):
    for run in (jobs.run_batch_scoped_job, jobs.run_event_time_job):
        with pytest.raises(ValueError, match="topic_partitions"):
            run(spark, _stream(spark, landing), jobs.JobPaths(str(tmp_path / "unknown")))


def test_topic_stored_as_a_folder_of_files_is_streamed_whole(spark, tmp_path):
    """The stored topic may be one file or a folder of files with any names."""
    topic = f"{tmp_path}/log_messages.parquet"
    _land(spark, topic, [record(at(1)), None], 1, 0)
    _land(spark, topic, [record(at(2)), None], 1, 1)  # offset 1 comes twice
    _land(spark, topic, [record(at(3))], 1, 0, partition=1)
    for query in (streams.log_stream_source, streams.stream_dedup_messages):
        got = sorted((r["partition"], r["offset"]) for r in query(spark, str(tmp_path)).collect())
        assert got == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert landed_partitions(spark, streams.landed_path(str(tmp_path))) == 2

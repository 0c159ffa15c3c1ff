"""Streaming queries over the landed topic of a data folder.

Each runs a Structured Streaming job to the end of the available input (``availableNow``)
with its checkpoint and outputs in a fresh folder under the session's checkpoint root, and
returns what the job wrote, read back as a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DetectionConfig
from ..functions.parsing import utc_day
from ..operators import detect, scoring
from ..schemas import ALERT_LOG_SCHEMA
from ..session import checkpointed, fresh_dir, table_path
from ..sources.topic import landed_partitions, landed_stream
from ..streaming import jobs, sinks
from .tables import Tables

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


def landed_path(data_dir: str) -> str:
    """Where the stored topic lands: files of that name in the data folder, or folders of files."""
    return table_path(data_dir, "log_messages*")


def landed_topic(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The stored topic as a stream: its files in the data folder, picked up as they land."""
    return landed_stream(spark, landed_path(data_dir), max_files_per_trigger=max_files)


def task_slots(spark: SparkSession) -> int:
    """Tasks for a bounded run over the stored topic: its few large files are spread over
    this many, and stream state is kept in this many partitions."""
    return spark.sparkContext.defaultParallelism


def _dedup_to_sink(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    paths = jobs.JobPaths(fresh_dir(spark, job))
    out = f"{paths.root}/messages"
    with jobs.state_partitions(spark, task_slots(spark)):
        (
            jobs.dedup_stream(landed_topic(spark, data_dir))
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    return spark.read.parquet(out)


def log_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest offset, each message delivered once."""
    out = _dedup_to_sink(spark, data_dir, "log_stream_source")
    return out.select("key", "value", "topic", "partition", "offset", "timestamp")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as a stream with copies dropped, however far apart they landed."""
    return _dedup_to_sink(spark, data_dir, "stream_dedup").select(*MESSAGE_COLUMNS)


def stream_window_alerts(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200) -> DataFrame:
    """Brute-force and volume windows kept open across batches in event time, emitted once."""
    paths = jobs.JobPaths(fresh_dir(spark, "stream_windows"))
    jobs.run_event_time_job(
        spark, landed_topic(spark, data_dir), paths, lateness_seconds=lateness_seconds, drain=True,
        partitions=task_slots(spark), signatures=False,
    )
    return spark.read.parquet(paths.windows).select("alert_type", "source_ip", "dest_ip", "window_start", "amount")


def _alert_log(spark: SparkSession, paths: jobs.JobPaths, with_window: bool = False) -> DataFrame:
    """The alert log a job wrote; empty when no batch raised an alert (nothing was written)."""
    cols = ["alert_id", "ip_source", "attack_type", "severity", "detected_at"]
    if with_window:
        cols.insert(4, "window_start")
    try:
        return spark.read.parquet(paths.alert_log).select(*cols)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        schema = ALERT_LOG_SCHEMA
        if with_window:
            schema = schema.add("window_start", "timestamp")
        return spark.createDataFrame([], schema).select(*cols)


def _batch_scoped(spark: SparkSession, data_dir: str, mode: str, job: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    paths = jobs.JobPaths(fresh_dir(spark, job))
    jobs.run_batch_scoped_job(
        spark, landed_topic(spark, data_dir), paths, mode, drain=True, partitions=task_slots(spark)
    )
    jobs.finish_sources(spark, paths, tables.ip_counters(), tables.ip_profiles())
    return _alert_log(spark, paths)


def tolerant_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning detection stream: per-batch windows and signatures, alert log and tables."""
    return _batch_scoped(spark, data_dir, "tolerant", "tolerant_job")


def strict_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-cleaning detection stream: strict time parsing, nothing dropped."""
    return _batch_scoped(spark, data_dir, "strict", "strict_job")


def stream_resume(spark: SparkSession, data_dir: str, seconds_before_stop: float = 3.0) -> DataFrame:
    """The tolerant job stopped while it runs live, and resumed from its checkpoint.

    The stop comes at an arbitrary moment, within a micro-batch or between two; what that
    micro-batch had written is replaced when it runs again.
    """
    tables = Tables(spark, data_dir)
    paths = jobs.JobPaths(fresh_dir(spark, "resumed_job"))
    topic_partitions = landed_partitions(spark, landed_path(data_dir))
    live = jobs.run_batch_scoped_job(
        spark, landed_topic(spark, data_dir, 1), paths, processing_time=jobs.TRIGGER, partitions=task_slots(spark),
        topic_partitions=topic_partitions,
    )
    live.awaitTermination(seconds_before_stop)
    live.stop()
    jobs.run_batch_scoped_job(
        spark, landed_topic(spark, data_dir, 1), paths, drain=True, topic_partitions=topic_partitions
    )
    jobs.finish_sources(spark, paths, tables.ip_counters(), tables.ip_profiles())
    return _alert_log(spark, paths)


def event_time_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time detection stream: windows open across batches, replay-safe outputs."""
    tables = Tables(spark, data_dir)
    paths = jobs.JobPaths(fresh_dir(spark, "event_time_job"))
    jobs.run_event_time_job(spark, landed_topic(spark, data_dir), paths, drain=True, partitions=task_slots(spark))
    jobs.finish_sources(spark, paths, tables.ip_counters(), tables.ip_profiles())
    return _alert_log(spark, paths, with_window=True)


def live_source_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source's counters and profile, kept current by the event-time job as it runs."""
    tables = Tables(spark, data_dir)
    paths = jobs.JobPaths(fresh_dir(spark, "live_source_tables"))
    stored = tables.ip_counters(), tables.ip_profiles()
    jobs.run_event_time_job(
        spark, landed_topic(spark, data_dir), paths, drain=True, partitions=task_slots(spark), stored=stored
    )
    counters, profiles = jobs.finish_sources(spark, paths, *stored)
    return counters.join(profiles, "ip_source", "full").select(
        "ip_source",
        F.coalesce("threat_score", F.lit(0)).cast("long").alias("threat_score"),
        F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"),
        "last_seen",
        F.when(F.size("attack_types") > 0, F.array_sort(F.array_distinct("attack_types"))).alias("attack_types"),
    )


def alert_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alert log plus one row per new alert record; a replayed batch adds nothing.

    The stored rows are written as their own batch, the new alert records as the next one,
    and the new batch is then written a second time, as a retried batch would be.
    """
    tables = Tables(spark, data_dir)
    root = fresh_dir(spark, "alert_log_sink")
    stored = tables.alert_log()
    sinks.append_alert_log(stored, root, -1)
    alerts = detect.all_alerts(tables.shared_matched())
    records = scoring.alert_records(alerts).select(*stored.columns)
    for _ in range(2):
        sinks.append_alert_log(records, root, 0)
    return spark.read.schema(ALERT_LOG_SCHEMA).parquet(root).select(*stored.columns)


_BACKFILL_COLUMNS = ("alert_id", "ip_source", "attack_type", "severity", "window_start", "detected_at")
_BACKFILL_SCHEMA = (
    "alert_id string, ip_source string, attack_type string, severity string, window_start timestamp, "
    "detected_at timestamp, detected_date date"
)


def write_backfill(
    spark: SparkSession, log: DataFrame, tables: Tables, paths: jobs.JobPaths, config: DetectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """All alerts of a stored log, written to the alert log and the per-source tables.

    The alert log's partitions of all dates in ``log`` are overwritten. Each gets a row without an
    alert id that marks it as processed, so a date that has no alerts any more is replaced too.
    Running it again over the same input gives the same tables: alert ids are stable hashes of
    what identifies each alert.
    """
    alerts = checkpointed(detect.all_alerts(log, config))
    records = scoring.alert_records(alerts).select(*_BACKFILL_COLUMNS).withColumn("detected_date", utc_day(F.col("detected_at")))
    dates = log.select(utc_day(F.col("timestamp")).alias("detected_date")).distinct()
    (
        records.unionByName(dates, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("detected_date")
        .parquet(paths.alert_log)
    )
    counters = scoring.merge_counters(tables.ip_counters(), scoring.threat_counters(alerts))
    profiles = scoring.merge_profiles(tables.ip_profiles(), scoring.threat_metadata(alerts))
    counters.write.mode("overwrite").parquet(f"{paths.counters}/upto=backfill")
    profiles.write.mode("overwrite").parquet(f"{paths.profiles}/upto=backfill")
    return alerts


def backfilled_alerts(spark: SparkSession, paths: jobs.JobPaths) -> DataFrame:
    """The alert log that ``write_backfill`` keeps, without its marks."""
    stored = spark.read.schema(_BACKFILL_SCHEMA).parquet(paths.alert_log)
    return stored.filter("alert_id IS NOT NULL").select(*_BACKFILL_COLUMNS)


def batch_detection_backfill(spark: SparkSession, data_dir: str,
                             config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """All detectors over the whole landed topic as one batch; returns the alert log it wrote."""
    tables, paths = Tables(spark, data_dir), jobs.JobPaths(fresh_dir(spark, "backfill"))
    write_backfill(spark, tables.shared_tolerant(), tables, paths, config)
    return backfilled_alerts(spark, paths)

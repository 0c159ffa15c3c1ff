"""Structured Streaming detection jobs over the log topic (or a folder of landed messages).

Two shapes of job are provided:

* ``run_batch_scoped_job`` behaves like a classic micro-batch detector: brute-force and volume
  windows are evaluated inside each arrival batch (the five seconds during which messages
  arrived).
* ``run_event_time_job`` adds up windows in event time over any number of arrival batches.

How the input is cut into micro-batches changes nothing. Messages are de-duplicated on
(partition, offset) with every id seen kept in the checkpoint. The totals of open windows and how
far every topic partition has come go from micro-batch to micro-batch; a window is closed, and
alerts once, when all partitions have passed the last arrival that could still count for it. Signature
alerts need no window and are written at once.

All writes replace what an earlier attempt of the same micro-batch wrote, and the source
position is in the checkpoint, so a stopped or failed job goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import BRUTE_FORCE_TYPE, DEFAULT_CONFIG, VOLUME_TYPE, DetectionConfig
from ..functions.parsing import (
    bytes_to_long,
    capped_long_sum,
    decode_utf8,
    parse_log_json,
    parse_time_strict,
    parse_time_tolerant,
)
from ..operators import detect, scoring
from ..operators.batches import TRIGGER_SECONDS, arrival_batch
from . import sinks
from .steps import PROGRESS_SCHEMA, Steps

#: How long after its event time a record may arrive to count, and how far before it.
LATENESS_SECONDS = 7200
FUTURE_SECONDS = 300
#: A live job looks for new messages this often.
TRIGGER = f"{TRIGGER_SECONDS} seconds"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ALERT_KEYS = ("detector", "alert_type", "source_ip", "dest_ip", "window_start", "partition", "offset")
_OPEN_SCHEMA = (
    "detector string, source_ip string, dest_ip string, window_start timestamp, batch_id bigint, "
    "closes timestamp, amount decimal(38,0), first_seen timestamp, last_seen timestamp"
)
_WINDOWS_SCHEMA = (
    "detector string, alert_type string, severity string, source_ip string, dest_ip string, "
    "window_start timestamp, partition int, offset bigint, amount bigint, batch_id bigint, "
    "first_seen timestamp, last_seen timestamp, batch bigint"
)


@dataclass(frozen=True)
class JobPaths:
    """Where a detection job keeps its outputs and its checkpoint."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def alert_log(self) -> str:
        return f"{self.root}/alert_log"

    @property
    def deltas(self) -> str:
        return f"{self.root}/source_deltas"

    @property
    def counters(self) -> str:
        return f"{self.root}/ip_counters"

    @property
    def profiles(self) -> str:
        return f"{self.root}/ip_profiles"

    @property
    def manifest(self) -> str:
        return f"{self.root}/snapshot_manifest"

    @property
    def steps(self) -> str:
        return f"{self.root}/steps"

    @property
    def windows(self) -> str:
        return f"{self.root}/window_alerts"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Starts the enclosed queries with ``partitions`` shuffle (and state) partitions.

    Their state is kept in RocksDB, on disk, as the ids of a long topic do not fit in memory. A
    streaming query takes its settings when it starts and keeps those of its state in its
    checkpoint, so the session's own values are back as soon as the block ends.
    """
    if not partitions:
        yield
        return
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    }
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def dedup_stream(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) passed on once, however far apart its copies are.

    Every id seen stays in the query's state: a watermark would bound it, but would also drop
    messages of partitions that lag behind. Long-running jobs should keep state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``), which holds it on disk.
    """
    return messages.dropDuplicates(["partition", "offset"])


def _parsed(messages: DataFrame) -> DataFrame:
    """Payload parsed once into a struct and expanded (per-field extraction from the parse
    would let the optimizer split it into one JSON parse per field)."""
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        F.col("value").isNotNull().alias("has_payload"),
        parse_log_json(decode_utf8(F.col("value"))).alias("_log"),
    ).select("partition", "offset", "broker_time", "has_payload", "_log.*")


def clean_stream(messages: DataFrame, mode: str = "tolerant") -> DataFrame:
    """Parsed log records of a message stream, with ``broker_time``.

    ``tolerant`` drops messages without payload or parsable (cleaned) time; ``strict`` parses
    the exact pattern and drops nothing, leaving unparsable times NULL.
    """
    rows = _parsed(messages)
    if mode == "strict":
        return rows.withColumn("timestamp", parse_time_strict(F.col("timestamp"))).drop("has_payload")
    return (
        rows.filter(F.col("has_payload") & F.col("timestamp").isNotNull())
        .withColumn("timestamp", parse_time_tolerant(F.col("timestamp")))
        .filter(F.col("timestamp").isNotNull())
        .drop("has_payload")
    )


def on_time(log: DataFrame, lateness_seconds: int = LATENESS_SECONDS, future_seconds: int = FUTURE_SECONDS) -> DataFrame:
    """Records that arrived soon enough after their event time, and not too long before it."""
    lag = F.unix_micros("broker_time") - F.unix_micros("timestamp")
    return log.filter((lag <= lateness_seconds * 1_000_000) & (lag >= -future_seconds * 1_000_000))


def window_partials(log: DataFrame, config: DetectionConfig, closes: Column) -> DataFrame:
    """Blocked attempts and bytes per window of these records, to be added up later.

    ``log`` has ``batch_id`` (NULL where windows go across arrival batches); ``closes`` is the
    arrival time from which a window can get no more records, given its end as ``window_end``.
    """
    measures = (
        ("brute_force", config.brute_force_window, F.col("dest_ip"), F.lit(1), F.col("action") == config.blocked_action),
        ("volume", config.volume_window, F.lit(None).cast("string"), bytes_to_long(F.col("bytes_transferred")), F.lit(True)),
    )
    found = None
    for detector, length, dest, amount, counted in measures:
        part = (
            log.filter(counted)
            .groupBy(F.window("timestamp", length).alias("w"), "source_ip", dest.alias("dest_ip"), "batch_id")
            .agg(
                F.sum(amount.cast("decimal(38,0)")).alias("amount"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"),
            )
            .withColumn("window_end", F.col("w.end"))
            .select(
                F.lit(detector).alias("detector"), "source_ip", "dest_ip", F.col("w.start").alias("window_start"),
                "batch_id", closes.alias("closes"), F.col("amount").cast("decimal(38,0)").alias("amount"),
                "first_seen", "last_seen",
            )
        )
        found = part if found is None else found.unionByName(part)
    return found


def window_alerts(partials: DataFrame, config: DetectionConfig) -> DataFrame:
    """Alerts of windows whose partial totals reach the detector's threshold together."""
    brute = F.col("detector") == "brute_force"
    return (
        partials.groupBy("detector", "source_ip", "dest_ip", "window_start", "batch_id")
        .agg(capped_long_sum(F.col("amount")).alias("amount"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        .filter(F.col("amount") >= F.when(brute, config.brute_force_threshold).otherwise(config.volume_threshold))
        .select(
            "detector",
            F.when(brute, BRUTE_FORCE_TYPE).otherwise(VOLUME_TYPE).alias("alert_type"),
            F.lit("high").alias("severity"), "source_ip", "dest_ip", "window_start",
            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
            "amount", "batch_id", "first_seen", "last_seen",
        )
    )


def corrected_windows(log: DataFrame, lateness_seconds: int = LATENESS_SECONDS, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows that alert with or without late records: both amounts, and what that changes.

    ``log`` has ``broker_time``. Records from ahead of their arrival never count.
    """
    lag = F.unix_micros("broker_time") - F.unix_micros("timestamp")
    parts = log.filter(lag >= -FUTURE_SECONDS * 1_000_000).withColumn("batch_id", (lag > lateness_seconds * 1_000_000).cast("long"))
    totals = (
        # Late records have partial totals of their own.
        window_partials(parts, config, F.lit(None).cast("timestamp"))
        .groupBy("detector", "source_ip", "dest_ip", "window_start")
        .agg(capped_long_sum(F.when(F.col("batch_id") == 0, F.col("amount"))).alias("issued"), capped_long_sum(F.col("amount")).alias("total"))
    )
    brute = F.col("detector") == "brute_force"
    least = F.when(brute, config.brute_force_threshold).otherwise(config.volume_threshold)
    issued, amount = (F.when(F.col(name) >= least, F.col(name)) for name in ("issued", "total"))
    status = F.when(issued.isNull(), "added").when(amount.isNull(), "withdrawn").when(issued != amount, "changed").otherwise("unchanged")
    return totals.filter(issued.isNotNull() | amount.isNotNull()).select(
        F.when(brute, BRUTE_FORCE_TYPE).otherwise(VOLUME_TYPE).alias("alert_type"), "source_ip", "dest_ip", "window_start",
        issued.alias("issued_amount"), amount.alias("amount"), status.alias("status"),
    )


def _signatures(batch: DataFrame, config: DetectionConfig) -> DataFrame:
    """Signature alerts in the layout of ``window_alerts``.

    A record without a parsable time (strict mode) is dated by its arrival.
    """
    seen = F.coalesce("first_seen", "broker_time")
    return detect.signature_alerts(batch, config, carry=("batch_id", "broker_time")).select(
        F.lit("pattern").alias("detector"), "alert_type", "severity", "source_ip",
        F.lit(None).cast("string").alias("dest_ip"), F.lit(None).cast("timestamp").alias("window_start"),
        "partition", "offset", F.lit(None).cast("long").alias("amount"), "batch_id",
        seen.alias("first_seen"), seen.alias("last_seen"),
    )


def _added_up(partials: DataFrame) -> DataFrame:
    """One row per window: the sums of its partial totals."""
    return partials.groupBy("detector", "source_ip", "dest_ip", "window_start", "batch_id", "closes").agg(
        F.sum("amount").cast("decimal(38,0)").alias("amount"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


class _Job:
    """One detection job: what it does with a micro-batch and with a finished input.

    Totals of windows that are still open go from step to step. Even steps are micro-batches, odd
    ones drain the job after a micro-batch, before more input comes.
    """

    def __init__(self, steps: Steps, paths: JobPaths, config: DetectionConfig, by_arrival: bool,
                 lateness_seconds: int, signatures: bool, stored: tuple[DataFrame, DataFrame] | None):
        self.spark, self.steps, self.paths, self.config = steps.spark, steps, paths, config
        self.by_arrival, self.lateness, self.signatures, self.stored = by_arrival, lateness_seconds, signatures, stored
        self.id_keys = (*_ALERT_KEYS, "batch_id") if by_arrival else _ALERT_KEYS

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Writes a micro-batch's signature alerts, adds to the window totals and closes windows."""
        step = 2 * batch_id
        before = self.steps.latest("open", _OPEN_SCHEMA, step - 1, step - 2)
        batch = batch.persist()
        try:
            if self.signatures:
                self._write_alerts(_signatures(batch, self.config), step, "signatures")
            counted, until = self.steps.advance(batch, step, before)
            if self.by_arrival:
                counted = counted.filter(F.col("timestamp").isNotNull())
                closes = F.timestamp_seconds((F.col("batch_id") + 1) * TRIGGER_SECONDS)
            else:
                counted = on_time(counted, self.lateness)
                closes = F.timestamp_seconds(F.unix_timestamp("window_end") + self.lateness)
            new = window_partials(counted, self.config, closes)
            totals = _added_up(self.steps.read("open", _OPEN_SCHEMA, before).unionByName(new)).persist()
            due = F.lit(False) if until is None else F.col("closes") <= F.lit(until)
            self._close(totals.filter(due), totals.filter(~due), step)
            totals.unpersist()
        finally:
            batch.unpersist()

    def _close(self, due: DataFrame, still_open: DataFrame, step: int) -> None:
        """Alerts on windows that can get no more records; the others go on to the next step."""
        self._write_alerts(window_alerts(due, self.config), step, "windows")
        self.steps.write(still_open, "open", step)
        if self.stored:
            finish_sources(self.spark, self.paths, *self.stored)

    def drain(self) -> None:
        """Closes all open windows of a finished input, as a step after its last micro-batch."""
        last = self.steps.last()
        if last is not None and last % 2 == 0:
            totals = self.steps.read("open", _OPEN_SCHEMA, last)
            progress = self.steps.read("progress", PROGRESS_SCHEMA, last)
            self._close(totals, totals.limit(0), last + 1)
            self.steps.write(progress, "progress", last + 1)

    def _write_alerts(self, alerts: DataFrame, step: int, stream: str) -> None:
        """One step's alerts: alert log, per-source totals and, for windows, their amounts."""
        alerts = alerts.persist()
        try:
            if alerts.isEmpty():
                return
            records = scoring.alert_records(alerts, id_keys=self.id_keys)
            columns = ["alert_id", "ip_source", "attack_type", "severity", "detected_at", "window_start"]
            sinks.append_alert_log(records.select(*columns), self.paths.alert_log, step, stream)
            sinks.write_source_deltas(alerts, self.paths.deltas, step, stream)
            if stream == "windows":
                sinks.overwrite_batch(alerts, self.paths.windows, step)
        finally:
            alerts.unpersist()

    def run(self, messages: DataFrame, mode: str, processing_time: str | None, drain: bool,
            partitions: int | None) -> StreamingQuery | None:
        """Starts the job; returns the running query, or None once a bounded run is over."""
        drains = drain and not processing_time
        if self.steps.topic_partitions is None and self.steps.idle_seconds is None and not drains:
            raise ValueError("a job that does not drain needs topic_partitions or idle_seconds to know when windows are over")
        sinks.prepare_source_tables(self.spark, self.paths.deltas, self.paths.manifest)
        self.spark.createDataFrame([], _WINDOWS_SCHEMA).write.mode("append").parquet(self.paths.windows)
        log = clean_stream(dedup_stream(messages), mode)
        log = arrival_batch(log) if self.by_arrival else log.withColumn("batch_id", F.lit(None).cast("long"))
        writer = log.writeStream.foreachBatch(self.process).option("checkpointLocation", self.paths.checkpoint)
        trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
        with state_partitions(self.spark, partitions):
            query = writer.trigger(**trigger).start()
        if processing_time:
            return query
        query.awaitTermination()
        if drains:
            self.drain()
        return None


def run_batch_scoped_job(
    spark: SparkSession,
    messages: DataFrame,
    paths: JobPaths,
    mode: str = "tolerant",
    config: DetectionConfig = DEFAULT_CONFIG,
    processing_time: str | None = None,
    drain: bool = False,
    partitions: int | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
    topic_partitions: int | None = None,
    idle_seconds: int | None = None,
) -> StreamingQuery | None:
    """Detects within each arrival batch and writes the alert log and per-source totals.

    Attempts and bytes add up only among messages that arrived in the same five seconds;
    signature detectors run on every record, in strict mode also on those without a parsable
    time. With ``processing_time`` the job runs until stopped and the running query is returned;
    otherwise it ends with the available input. ``drain`` then closes the windows still open:
    use it when the input is finished, as later records for them no longer count. ``stored``
    (counters, profiles) keeps the per-source tables current after every micro-batch.
    ``topic_partitions`` is the number of topic partitions with messages (for landed files see
    ``landed_partitions``): no window closes before that many have been seen. Without it windows
    close only when the input is drained, so a job that does not drain must have it, or
    ``idle_seconds``: a partition whose last message is that much older than the newest one is not
    waited for, and what it brings too late is set aside in the step table ``late``.
    ``partitions`` sets the shuffle and state partitions of the job's first run.
    """
    job = _Job(Steps(spark, paths.steps, topic_partitions, idle_seconds), paths, config, True, LATENESS_SECONDS, True, stored)
    return job.run(messages, mode, processing_time, drain, partitions)


def run_event_time_job(
    spark: SparkSession,
    messages: DataFrame,
    paths: JobPaths,
    config: DetectionConfig = DEFAULT_CONFIG,
    lateness_seconds: int = LATENESS_SECONDS,
    processing_time: str | None = None,
    drain: bool = False,
    partitions: int | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
    topic_partitions: int | None = None,
    signatures: bool = True,
    idle_seconds: int | None = None,
) -> StreamingQuery | None:
    """Detects in event time, however far apart the records of a window arrive.

    Records more than ``lateness_seconds`` older than their arrival, or more than five minutes
    ahead of it, do not count for windows; signature alerts cover all cleaned records. Other
    parameters are as in ``run_batch_scoped_job``.
    """
    job = _Job(Steps(spark, paths.steps, topic_partitions, idle_seconds), paths, config, False, lateness_seconds, signatures, stored)
    return job.run(messages, "tolerant", processing_time, drain, partitions)


def finish_sources(
    spark: SparkSession,
    paths: JobPaths,
    stored_counters: DataFrame,
    stored_profiles: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Per-source snapshots covering every batch written so far (see ``snapshot_sources``)."""
    return sinks.snapshot_sources(
        spark, stored_counters, stored_profiles, paths.deltas, paths.counters, paths.profiles,
        paths.manifest,
    )

"""Live follow-ups: results that need several records, reported as soon as they are final.

A follow-up keeps the rows it may still need, such as open sessions, as a small table from step to
step (see ``steps``). What is final follows from how far every topic partition has come, not from
the order in which records happen to be read: how the input is cut and where a job is stopped
change nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_CONFIG, DetectionConfig
from ..functions.signatures import family_matches
from ..operators.asof import nearest_before
from .jobs import LATENESS_SECONDS, clean_stream, dedup_stream, on_time, state_partitions
from .steps import Steps


def matching_types(config: DetectionConfig = DEFAULT_CONFIG) -> Column:
    """The alert types of all signature families that a record matches."""
    return F.array_compact(F.array(*[F.when(family_matches(f), F.lit(f.alert_type)) for f in config.families]))


@dataclass(frozen=True)
class Sessions:
    """Sessions of a source's signature-alerting records, parted by more than ``gap_seconds``.

    Rows are partial sessions. Records of one stretch of ``gap_seconds`` belong together anyway, so
    they are added up before the shuffle and a busy source reaches its task as a row per stretch.
    """

    gap_seconds: int = 300
    lateness_seconds: int = LATENESS_SECONDS
    config: DetectionConfig = field(default=DEFAULT_CONFIG)

    state_schema = (
        "source_ip string, session_start timestamp, session_end timestamp, records bigint, alerts bigint, attack_types array<string>"
    )
    result_schema = state_schema

    def rows(self, log: DataFrame) -> DataFrame:
        stretch = F.floor(F.unix_micros("timestamp") / F.lit(self.gap_seconds * 1_000_000))
        alerts = log.filter("source_ip IS NOT NULL").select("source_ip", "timestamp", F.posexplode(matching_types(self.config)).alias("place", "alert_type"))
        return (
            alerts.groupBy("source_ip", stretch.alias("stretch"))
            .agg(
                F.min("timestamp").alias("session_start"),
                F.max("timestamp").alias("session_end"),
                F.count_if(F.col("place") == 0).alias("records"),
                F.count(F.lit(1)).alias("alerts"),
                F.array_sort(F.collect_set("alert_type")).alias("attack_types"),
            )
            .drop("stretch")
        )

    def advance(self, rows: DataFrame, until: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
        """Partial sessions joined to longer ones, split into those that are over and open ones."""
        in_order = Window.partitionBy("source_ip").orderBy("session_start", "session_end")
        reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.unix_micros("session_start") - F.unix_micros(reach) > self.gap_seconds * 1_000_000
        opens = rows.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        merged = (
            opens.withColumn("number", F.sum("opens").over(in_order))
            .groupBy("source_ip", "number")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("records").alias("records"),
                F.sum("alerts").alias("alerts"),
                # At most one array per set of alert types.
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("attack_types")))).alias("attack_types"),
            )
            .drop("number")
        )
        over = _passed(F.col("session_end"), self.gap_seconds + self.lateness_seconds, until)
        return merged.filter(over), merged.filter(~over)


@dataclass(frozen=True)
class ScanThenInjection:
    """SQL injections whose source used a scanning tool at most ``within_seconds`` before.

    Rows are scans and injections; both are kept only for as long as a partner can still come.
    """

    within_seconds: int = 600
    lateness_seconds: int = LATENESS_SECONDS
    config: DetectionConfig = field(default=DEFAULT_CONFIG)

    state_schema = "is_scan boolean, source_ip string, at timestamp, partition int, offset bigint, request_path string"
    result_schema = (
        "source_ip string, partition int, offset bigint, injected_at timestamp, request_path string, "
        "scan_partition int, scan_offset bigint, scanned_at timestamp"
    )

    def rows(self, log: DataFrame) -> DataFrame:
        tool, sql = (next(f for f in self.config.families if f.name == name) for name in ("tool", "sql"))
        kinds = F.array_compact(F.array(F.when(family_matches(tool), F.lit(True)), F.when(family_matches(sql), F.lit(False))))
        found = log.filter("source_ip IS NOT NULL").select(
            F.explode(kinds).alias("is_scan"), "source_ip", F.col("timestamp").alias("at"), "partition", "offset", "request_path"
        )
        return found.withColumn("request_path", F.when(~F.col("is_scan"), F.col("request_path")))

    def advance(self, rows: DataFrame, until: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
        injections = rows.filter("NOT is_scan").drop("is_scan")
        scans = rows.filter("is_scan").select("source_ip", "at", "partition", "offset")
        due = _passed(F.col("at"), self.lateness_seconds, until)
        pairs = nearest_before(injections.filter(due), scans, ("source_ip",), self.within_seconds).filter("found IS NOT NULL")
        useless = _passed(F.col("at"), self.within_seconds + self.lateness_seconds, until)
        return (
            pairs.select(
                "source_ip", "partition", "offset", F.col("at").alias("injected_at"), "request_path",
                F.col("found.partition").alias("scan_partition"), F.col("found.offset").alias("scan_offset"), F.col("found.at").alias("scanned_at"),
            ),
            rows.filter(F.when(F.col("is_scan"), ~useless).otherwise(~due)),
        )


def _passed(time: Column, seconds: int, until: dt.datetime | None) -> Column:
    """No record that arrives from now on can be within ``seconds`` after ``time``."""
    if until is None:
        return F.lit(False)
    return F.unix_micros(time) + seconds * 1_000_000 < F.unix_micros(F.lit(until))


class _Job:
    """What a follow-up does with a micro-batch and with a finished input."""

    def __init__(self, steps: Steps, follow_up: Sessions | ScanThenInjection):
        self.steps, self.follow_up = steps, follow_up

    def process(self, batch: DataFrame, step: int) -> None:
        before = step - 1 if step else None
        batch = batch.persist()
        try:
            counted, until = self.steps.advance(batch, step, before)
            new_rows = self.follow_up.rows(on_time(counted, self.follow_up.lateness_seconds))
            rows = self.steps.read("state", self.follow_up.state_schema, before).unionByName(new_rows).persist()
            final, still_open = self.follow_up.advance(rows, until)
            self.steps.write(final, "results", step)
            self.steps.write(still_open, "state", step)
            rows.unpersist()
        finally:
            batch.unpersist()

    def drain(self) -> None:
        """Reports what is still open, as a step after the last one.

        If more input comes after all, its first micro-batch has that step's number: it goes on from
        the state before and replaces what was reported here.
        """
        last = self.steps.last()
        if last is not None:
            final, _ = self.follow_up.advance(self.steps.read("state", self.follow_up.state_schema, last), dt.datetime(9999, 1, 1))
            self.steps.write(final, "results", last + 1)


def follow_up_results(spark: SparkSession, root: str, follow_up) -> DataFrame:
    """Everything a follow-up job has reported so far."""
    return spark.read.schema(f"{follow_up.result_schema}, step int").parquet(f"{root}/results").drop("step")


def run_follow_up(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    follow_up: Sessions | ScanThenInjection,
    processing_time: str | None = None,
    drain: bool = False,
    partitions: int | None = None,
    topic_partitions: int | None = None,
    idle_seconds: int | None = None,
) -> StreamingQuery | None:
    """Follows a message stream up and writes final results under ``root`` while it runs.

    With ``processing_time`` the job runs until stopped and the running query is returned; otherwise
    it ends with the available input, and ``drain`` then reports what is still open. Started again
    with the same ``root``, it goes on where it was.

    Results are final once all ``topic_partitions`` have passed them. A live job on a topic with
    quiet partitions sets ``idle_seconds``: a partition whose last message is that much older than
    the newest one is not waited for. Messages it brings later from before the time already
    reported are set aside in the table ``late`` instead of being counted.
    """
    job = _Job(Steps(spark, root, topic_partitions, idle_seconds), follow_up)
    spark.createDataFrame([], follow_up.result_schema).write.mode("append").parquet(f"{root}/results/step=-1")
    log = clean_stream(dedup_stream(messages))
    writer = log.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{root}/checkpoint")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    with state_partitions(spark, partitions):
        query = writer.trigger(**trigger).start()
    if processing_time:
        return query
    query.awaitTermination()
    if drain:
        job.drain()
    return None

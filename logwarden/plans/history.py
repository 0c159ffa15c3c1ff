"""Jobs that build tables from everything there is: typed history, file alerts, traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_time_tolerant
from ..operators import detect
from ..operators.history import HISTORY_SCHEMA, log_history
from ..operators.rollups import ROLLUP_SCHEMA, store_rollup, traffic_per_span
from ..session import fresh_dir
from ..sources.csv_logs import ingest_csv_lines, quarantined_csv_lines
from ..sources.messages import judged_messages
from ..streaming.jobs import LATENESS_SECONDS, JobPaths, corrected_windows
from .streams import write_backfill
from .tables import Tables


def run_history(spark: SparkSession, tables: Tables, root: str) -> None:
    """Writes the history by event date under ``root``, and what is unusable beside it.

    A run replaces the dates it has records for. A record that was published since is then there
    as a message of the same date, so no date keeps a stale row and a second run adds nothing.
    """
    parsed, lines = fresh_dir(spark, "parsed_messages"), fresh_dir(spark, "parsed_lines")
    judged_messages(tables.messages()).write.parquet(parsed)
    ingest_csv_lines(tables.log_lines()).write.parquet(lines)
    messages, files = spark.read.parquet(parsed), spark.read.parquet(lines)
    history = log_history(messages, files)
    history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(f"{root}/history")
    messages.filter("reason IS NOT NULL").select("partition", "offset", "reason", "value").write.mode("overwrite").parquet(f"{root}/rejected_messages")
    _rejected_lines(tables, files).write.mode("overwrite").parquet(f"{root}/rejected_lines")


def _rejected_lines(tables: Tables, files: DataFrame) -> DataFrame:
    """Malformed lines, and well-formed ones without a readable time."""
    timeless = files.filter(parse_time_tolerant(F.col("timestamp")).isNull()).select("file_name", "line_no")
    lines = tables.log_lines().join(timeless, ["file_name", "line_no"]).select("file_name", "line_no", "line", F.lit("bad_timestamp").alias("reason"))
    return quarantined_csv_lines(tables.log_lines()).unionByName(lines)


def log_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed history of all logs, with the file records that never reached the topic."""
    root = fresh_dir(spark, "log_history")
    run_history(spark, Tables(spark, data_dir), root)
    columns = [part.split()[0] for part in HISTORY_SCHEMA.split(", ")]
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history").select(*columns)


def csv_file_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All detectors over the CSV files, without a topic; a line takes the place of a message.

    Writes the alert log, per-source tables and set-aside lines.
    """
    tables, paths = Tables(spark, data_dir), JobPaths(fresh_dir(spark, "csv_detection"))
    files = ingest_csv_lines(tables.log_lines())
    _rejected_lines(tables, files).write.parquet(f"{paths.root}/rejected_lines")
    records = files.withColumn("timestamp", parse_time_tolerant(F.col("timestamp"))).filter("timestamp IS NOT NULL")
    records.withColumnsRenamed({"file_name": "partition", "line_no": "offset"}).write.parquet(f"{paths.root}/records")
    log = spark.read.parquet(f"{paths.root}/records")
    alerts = write_backfill(spark, log, tables, paths)
    return alerts.select(*detect.ALERT_COLUMNS).withColumnsRenamed({"partition": "file_name", "offset": "line_no"})


def traffic_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly traffic per host, from stored hourly summaries alone."""
    path = f"{fresh_dir(spark, 'traffic_rollup')}/hourly"
    store_rollup(Tables(spark, data_dir).tolerant(), path, "landed")
    return traffic_per_span(spark.read.schema(ROLLUP_SCHEMA).parquet(path)).select(
        "dest_ip", "span", "span_start", "records", "est_sources", "n", "p50", "p99"
    )


_CORRECTION_SCHEMA = (
    "alert_type string, source_ip string, dest_ip string, window_start timestamp, issued_amount bigint, amount bigint, status string"
)


def late_alert_correction_job(spark: SparkSession, data_dir: str, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Windowed alerts after late records have arrived, beside what was issued without them.

    Totals of the late records are added to those of the counted ones. Writes the corrected alerts
    and, apart, a record of every correction.
    """
    root = fresh_dir(spark, "alert_correction")
    log = Tables(spark, data_dir).shared_tolerant(with_broker_time=True)
    corrected_windows(log, lateness_seconds).write.parquet(f"{root}/windows")
    windows = spark.read.schema(_CORRECTION_SCHEMA).parquet(f"{root}/windows")
    windows.filter("amount IS NOT NULL").drop("issued_amount", "status").write.parquet(f"{root}/alerts")
    windows.filter("status != 'unchanged'").write.parquet(f"{root}/corrections")
    return windows

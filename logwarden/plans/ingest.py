"""Queries that read raw CSV log files and replay them onto the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir
from ..sources.csv_logs import ingest_csv_lines, quarantined_csv_lines
from ..sources.topic import encode_messages, publish_to_folder, read_topic_folder
from .tables import Tables


def csv_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per well-formed CSV data line, fields named by each file's header."""
    return ingest_csv_lines(Tables(spark, data_dir).log_lines())


def csv_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV data line the ingest sets aside, with the reason, written to its own table."""
    out = fresh_dir(spark, "csv_quarantine")
    quarantined_csv_lines(Tables(spark, data_dir).log_lines()).write.parquet(out)
    return spark.read.parquet(out)


def log_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ingested CSV record as a keyed JSON message."""
    return encode_messages(csv_log_ingest(spark, data_dir))


def log_message_publish(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Encoded messages published to a topic folder, read back with their landing partition."""
    topic = fresh_dir(spark, "topic")
    publish_to_folder(log_message_encode(spark, data_dir), topic, partitions)
    return read_topic_folder(spark, topic).select("key", "value", "partition")


def csv_replay_publish(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """The producer job: ingest CSV files, set malformed lines aside, publish keyed messages.

    Returns the published messages as read back from the topic folder.
    """
    lines = Tables(spark, data_dir).log_lines()
    quarantine = fresh_dir(spark, "csv_quarantine")
    quarantined_csv_lines(lines).write.parquet(quarantine)
    topic = fresh_dir(spark, "topic")
    publish_to_folder(encode_messages(ingest_csv_lines(lines)), topic, partitions)
    return read_topic_folder(spark, topic).select("key", "value")

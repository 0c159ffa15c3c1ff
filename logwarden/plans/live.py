"""Follow-ups of the live stream, run to the end of the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir
from ..streaming.follow_ups import ScanThenInjection, Sessions, follow_up_results, run_follow_up
from .streams import landed_topic, task_slots


def _followed(spark: SparkSession, data_dir: str, follow_up) -> DataFrame:
    root = fresh_dir(spark, type(follow_up).__name__)
    run_follow_up(spark, landed_topic(spark, data_dir), root, follow_up, drain=True, partitions=task_slots(spark))
    return follow_up_results(spark, root, follow_up)


def stream_source_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Each source's attack sessions, reported once they are over while traffic continues."""
    return _followed(spark, data_dir, Sessions(gap_seconds))


def scan_then_injection_pairs(spark: SparkSession, data_dir: str, within_seconds: int = 600) -> DataFrame:
    """SQL injections by sources that had just used a scanning tool."""
    return _followed(spark, data_dir, ScanThenInjection(within_seconds))

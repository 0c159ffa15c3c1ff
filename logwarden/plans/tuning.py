"""Queries that help to tune the detectors with the analysts' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tuning
from .tables import Tables


def detection_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that each threshold of the windowed detectors would raise, and how many labels support."""
    return tuning.threshold_curve(Tables(spark, data_dir).tolerant())


def missed_attack_terms(spark: SparkSession, data_dir: str, least_records: int = 5) -> DataFrame:
    """Words of flagged records that no built-in signature caught."""
    return tuning.missed_terms(Tables(spark, data_dir).tolerant(), least_records)

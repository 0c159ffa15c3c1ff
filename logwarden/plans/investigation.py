"""Queries that follow alerts up: evidence, break-ins, hidden attacks, sequences, busy networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.addresses import normalize_ip
from ..operators import investigate
from ..session import checkpointed
from .tables import Tables


def alert_evidence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log records behind every alert."""
    return investigate.alert_evidence(Tables(spark, data_dir).shared_tolerant())


def brute_force_breakthroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force alerts followed by an allowed access: possibly successful break-ins."""
    return investigate.breakthroughs(Tables(spark, data_dir).shared_tolerant())


def evasive_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks hidden from the path signatures by percent-encoding or letter case."""
    hits = Tables(spark, data_dir).hits(investigate.hidden_types(), "source_ip", "request_path")
    return investigate.evasive_alerts(hits)


def attack_sequences(spark: SparkSession, data_dir: str, within_seconds: int = investigate.DAY_SECONDS) -> DataFrame:
    """Sources that scanned, then injected, then sent a lot of data: possible theft."""
    return investigate.attack_sequences(Tables(spark, data_dir).shared_matched(), within_seconds=within_seconds)


def busy_address_ranges(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Address ranges that send much of the traffic, to throttle whole networks.

    Records are counted per address as written first, so few addresses are normalised.
    """
    counts = Tables(spark, data_dir).tolerant().groupBy("source_ip").agg(F.count(F.lit(1)).alias("records"))
    sources = counts.select(normalize_ip(F.col("source_ip")).alias("ip_norm"), "records").filter(F.col("ip_norm").contains("."))
    return investigate.busy_ranges(checkpointed(sources), share)

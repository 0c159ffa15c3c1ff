"""Queries that score sources and work on the stored alert log and per-source tables."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DetectionConfig
from ..functions.parsing import utc_day
from ..functions.signatures import points_of_severity
from ..operators import detect, scoring
from ..operators.sessions import gap_sessions
from ..session import fresh_dir
from ..streaming import sinks
from ..streaming.jobs import JobPaths, finish_sources
from .tables import Tables


def _alerts(spark: SparkSession, data_dir: str, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    return detect.all_alerts(Tables(spark, data_dir).shared_matched(config), config)


def severity_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity each stored alert's type maps to (low for unlisted types)."""
    log = Tables(spark, data_dir).alert_log()
    return scoring.severity_classify(log).select("alert_id", "attack_type", "severity_class")


def severity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each stored alert's severity; unknown severities get NULL points and a warning."""
    log = Tables(spark, data_dir).alert_log()
    try:
        scoring.validate_severities(log)
    except ValueError as unknown:
        warnings.warn(str(unknown), stacklevel=2)
    return scoring.severity_score(log).select("alert_id", "severity", "points")


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new alert in the alert-log layout, with a stable id and a detection time."""
    return scoring.alert_records(_alerts(spark, data_dir)).select(*scoring.ALERT_LOG_COLUMNS)


def threat_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and alert count per source over the new alerts."""
    return scoring.threat_counters(_alerts(spark, data_dir))


def threat_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sighting and sorted attack types per source over the new alerts."""
    return scoring.threat_metadata(_alerts(spark, data_dir))


def _upserted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The new alerts applied to the stored per-source tables as batch 0 of a fresh job.

    The new totals are written as that batch's delta and merged into a new snapshot whose
    manifest records the batch; applying the same batch again rewrites the same delta and
    leaves the snapshot as it is.
    """
    tables = Tables(spark, data_dir)
    paths = JobPaths(fresh_dir(spark, "upsert"))
    sinks.write_source_deltas(_alerts(spark, data_dir), paths.deltas, 0)
    return finish_sources(spark, paths, tables.ip_counters(), tables.ip_profiles())


def threat_counters_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters plus the new alerts' totals, written as a new snapshot."""
    return _upserted(spark, data_dir)[0]


def threat_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles merged with the new alerts' sightings and types, as a new snapshot."""
    return _upserted(spark, data_dir)[1]


def per_source_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute per-source counters and profile rebuilt from the stored alert log.

    Written as counters and profile snapshots; returns both side by side, read back.
    """
    root = fresh_dir(spark, "rebuild")
    rebuilt = scoring.rebuild_from_alert_log(Tables(spark, data_dir).alert_log())
    rebuilt.write.parquet(f"{root}/all")
    table = spark.read.parquet(f"{root}/all")
    table.select("ip_source", "threat_score", "alert_count").write.parquet(f"{root}/ip_counters")
    table.select("ip_source", "last_seen", "attack_types").write.parquet(f"{root}/ip_profiles")
    return table


def counters_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose stored counters disagree with what the stored alert log supports."""
    tables = Tables(spark, data_dir)
    return scoring.reconcile_counters(
        tables.ip_counters(), scoring.rebuild_from_alert_log(tables.alert_log())
    )


def ip_threat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters and profile of each source in one row."""
    tables = Tables(spark, data_dir)
    return scoring.threat_view(tables.ip_counters(), tables.ip_profiles())


def top_risk_sources(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest stored threat scores, with stored attack types."""
    tables = Tables(spark, data_dir)
    return scoring.top_risk_sources(tables.ip_counters(), tables.ip_profiles(), n)


def new_attacker_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources alerting in the new logs that have no stored profile, with first sighting.

    The anti-join against stored profiles runs on the per-source aggregate, one row per
    source, rather than on the alerts.
    """
    tables = Tables(spark, data_dir)
    per_source = (
        _alerts(spark, data_dir)
        .filter(F.col("source_ip").isNotNull())
        .groupBy(F.col("source_ip").alias("ip_source"))
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.count(F.lit(1)).alias("n_alerts"),
            F.array_sort(F.collect_set("alert_type")).alias("attack_types"),
        )
    )
    return per_source.join(tables.ip_profiles().select("ip_source"), "ip_source", "left_anti")


def duplicate_alert_collapse(spark: SparkSession, data_dir: str, within_seconds: int = 60) -> DataFrame:
    """Stored alerts with replayed copies folded into the first row of each chain.

    Rows of one (source, type, severity) less than ``within_seconds`` apart form a chain;
    the chains are found by ``gap_sessions``, which splits a busy key by time bucket.
    """
    log = Tables(spark, data_dir).alert_log()
    keys = ("ip_source", "attack_type", "severity")
    chained = gap_sessions(log, keys, "detected_at", ("alert_id",), within_seconds)
    return chained.groupBy(*keys, "session_start", "session_tiebreak").agg(
        F.count(F.lit(1)).alias("copies")
    ).select(
        F.col("session_tiebreak.alert_id").alias("alert_id"),
        *keys,
        F.col("session_start").alias("detected_at"),
        "copies",
    )


def attack_type_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, distinct sources and points per UTC day and attack type in the stored log."""
    log = Tables(spark, data_dir).alert_log()
    return log.groupBy(utc_day(F.col("detected_at")).alias("day"), "attack_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("ip_source").alias("sources"),
        F.sum(F.coalesce(points_of_severity(F.col("severity")), F.lit(0))).cast("long").alias("points"),
    )


def repeated_offender_sources(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Sources of the stored log that alerted on at least ``min_days`` distinct UTC days.

    Rows are first reduced to one per (source, day) with partial aggregation, so a source
    with many alerts reaches its reducer as at most one row per day and task.
    """
    log = Tables(spark, data_dir).alert_log()
    daily = log.groupBy("ip_source", utc_day(F.col("detected_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("detected_at").alias("first"),
        F.max("detected_at").alias("last"),
    )
    return (
        daily.groupBy("ip_source")
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.sum("n").cast("long").alias("alerts"),
            F.min("first").alias("first_alert"),
            F.max("last").alias("last_alert"),
        )
        .filter(F.col("active_days") >= min_days)
    )


def returning_attacker_sources(spark: SparkSession, data_dir: str, quiet_days: int = 7) -> DataFrame:
    """Sources with a stored profile that alert again after at least ``quiet_days`` of quiet.

    quiet_days is measured from the stored last sighting to the source's first alert in the
    new logs (event time of the records behind it). New alerts are reduced to one row per
    source before meeting the stored profiles, so both join sides have one row per source.
    """
    tables = Tables(spark, data_dir)
    first_new = (
        _alerts(spark, data_dir)
        .filter(F.col("source_ip").isNotNull())
        .groupBy(F.col("source_ip").alias("ip_source"))
        .agg(F.min("first_seen").alias("first_new_alert"), F.count(F.lit(1)).alias("new_alerts"))
    )
    stored = tables.ip_profiles().select("ip_source", "last_seen")
    gap_seconds = F.unix_seconds("first_new_alert") - F.unix_seconds("last_seen")
    return (
        first_new.join(stored, "ip_source")
        .withColumn("quiet_days", (gap_seconds / F.lit(86400.0)))
        .filter(F.col("quiet_days") >= quiet_days)
        .select("ip_source", "last_seen", "first_new_alert", "quiet_days", "new_alerts")
    )


def source_address_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's counters and profile in one row, however its text was written.

    Writes both tables anew, and a table of the written forms that went into each address.
    """
    root = fresh_dir(spark, "merged_addresses")
    merged, forms = scoring.merge_addresses(*_upserted(spark, data_dir))
    merged.write.parquet(f"{root}/sources")
    sources = spark.read.schema(
        "ip_source string, written_forms bigint, threat_score bigint, alert_count bigint, last_seen timestamp, attack_types array<string>"
    ).parquet(f"{root}/sources")
    sources.select("ip_source", "threat_score", "alert_count").write.parquet(f"{root}/ip_counters")
    sources.filter("last_seen IS NOT NULL").select("ip_source", "last_seen", "attack_types").write.parquet(f"{root}/ip_profiles")
    forms.write.parquet(f"{root}/written_forms")
    return sources

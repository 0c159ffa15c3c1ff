"""From alerts to the alert log, per-source threat scores and per-source attack profiles.

The alert log is the source of truth; the per-source tables are aggregates of alerts. Merges
with stored tables are written as ``union`` then ``groupBy``: one shuffle on the source
address with map-side partial aggregation, so a source holding a large share of all alerts
reaches its reducer as one pre-aggregated row per task, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SEVERITY_BY_TYPE, SEVERITY_POINTS
from ..functions.addresses import normalize_ip
from ..functions.identity import stable_id
from ..functions.signatures import points_of_severity, severity_of_type

ALERT_LOG_COLUMNS = ("alert_id", "ip_source", "attack_type", "severity", "detected_at")


def severity_classify(alerts: DataFrame, type_col: str = "attack_type",
                      table: Mapping[str, str] = SEVERITY_BY_TYPE) -> DataFrame:
    """Adds ``severity_class``: the severity a label maps to, low for unlisted labels."""
    return alerts.withColumn("severity_class", severity_of_type(F.col(type_col), table))


def severity_score(alerts: DataFrame, severity_col: str = "severity",
                   weights: Mapping[str, int] = SEVERITY_POINTS) -> DataFrame:
    """Adds ``points`` for each severity; severities without a weight get NULL points."""
    return alerts.withColumn("points", points_of_severity(F.col(severity_col), weights))


def unknown_severities(alerts: DataFrame, severity_col: str = "severity",
                       weights: Mapping[str, int] = SEVERITY_POINTS) -> DataFrame:
    """Severities that have no weight, with how many rows carry each: the validation report."""
    return (
        alerts.filter(points_of_severity(F.col(severity_col), weights).isNull())
        .groupBy(F.col(severity_col).alias("severity"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def validate_severities(alerts: DataFrame, severity_col: str = "severity",
                        weights: Mapping[str, int] = SEVERITY_POINTS) -> None:
    """Raises if any row has a severity without a weight; ``unknown_severities`` lists them."""
    found = unknown_severities(alerts, severity_col, weights)
    kinds, rows, example = found.agg(F.count(F.lit(1)), F.sum("rows"), F.max_by("severity", "rows")).first()
    if kinds:
        raise ValueError(f"severities without points: {kinds} in {rows} rows, most often {example!r}")


def alert_records(
    alerts: DataFrame,
    id_keys: tuple[str, ...] = ("detector", "alert_type", "source_ip", "dest_ip",
                                "window_start", "partition", "offset"),
    detected_at: str = "event",
) -> DataFrame:
    """Alerts in the alert-log layout, each with a stable id and a detection time.

    The id hashes what identifies an alert (its detector, type, group keys and window, or
    the message it came from), so recomputing the same input yields the same ids and a
    replayed write changes nothing. ``detected_at`` is the latest event time behind the
    alert (``"event"``, repeatable) or the wall clock (``"processing"``).
    """
    when = F.col("last_seen") if detected_at == "event" else F.current_timestamp()
    present = [k for k in id_keys if k in alerts.columns]
    return alerts.select(
        stable_id(*[F.col(k) for k in present]).alias("alert_id"),
        F.col("source_ip").alias("ip_source"),
        F.col("alert_type").alias("attack_type"),
        "severity",
        when.alias("detected_at"),
        *[c for c in alerts.columns if c in ("window_start", "batch_id")],
    )


def threat_counters(alerts: DataFrame, weights: Mapping[str, int] = SEVERITY_POINTS,
                    source_col: str = "source_ip", severity_col: str = "severity") -> DataFrame:
    """Total points and number of alerts per source; alerts without a source are left out."""
    return (
        alerts.filter(F.col(source_col).isNotNull())
        .groupBy(F.col(source_col).alias("ip_source"))
        .agg(
            F.sum(F.coalesce(points_of_severity(F.col(severity_col), weights), F.lit(0)))
            .cast("long")
            .alias("threat_score"),
            F.count(F.lit(1)).alias("alert_count"),
        )
    )


def threat_metadata(alerts: DataFrame, source_col: str = "source_ip",
                    type_col: str = "alert_type", time_col: str = "last_seen") -> DataFrame:
    """Latest sighting and sorted distinct attack types per source; no-source alerts left out.

    The set of types per source is bounded by the number of labels, so collecting it is
    safe however many alerts a source raises.
    """
    return (
        alerts.filter(F.col(source_col).isNotNull())
        .groupBy(F.col(source_col).alias("ip_source"))
        .agg(
            F.max(time_col).alias("last_seen"),
            F.array_sort(F.collect_set(type_col)).alias("attack_types"),
        )
    )


def merge_counters(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored totals plus new totals per source, matched by exact text; new sources are added."""
    cols = ["ip_source", "threat_score", "alert_count"]
    return (
        stored.select(*cols)
        .unionByName(new.select(*cols))
        .groupBy("ip_source")
        .agg(
            F.sum("threat_score").cast("long").alias("threat_score"),
            F.sum("alert_count").cast("long").alias("alert_count"),
        )
    )


def merge_profiles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored profiles with new sightings: types united, last sighting replaced where new.

    A source without new alerts keeps its stored row exactly; the merged type set is NULL
    only when both sides are empty.
    """
    both = stored.select(
        "ip_source",
        F.col("last_seen").alias("stored_seen"),
        F.lit(None).cast("timestamp").alias("new_seen"),
        F.coalesce("attack_types", F.array().cast("array<string>")).alias("types"),
    ).unionByName(
        new.select(
            "ip_source",
            F.lit(None).cast("timestamp").alias("stored_seen"),
            F.col("last_seen").alias("new_seen"),
            F.coalesce("attack_types", F.array().cast("array<string>")).alias("types"),
        )
    )
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_list("types"))))
    return (
        both.groupBy("ip_source")
        .agg(
            F.max("new_seen").alias("new_seen"),
            F.max("stored_seen").alias("stored_seen"),
            merged.alias("types"),
        )
        .select(
            "ip_source",
            F.coalesce("new_seen", "stored_seen").alias("last_seen"),
            F.when(F.size("types") > 0, F.col("types")).alias("attack_types"),
        )
    )


def rebuild_from_alert_log(alert_log: DataFrame,
                           weights: Mapping[str, int] = SEVERITY_POINTS) -> DataFrame:
    """Absolute per-source counters and profile from the alert log; every row counts.

    Rows whose severity has no weight add no points but still count as alerts.
    """
    points = F.coalesce(points_of_severity(F.col("severity"), weights), F.lit(0))
    return alert_log.groupBy("ip_source").agg(
        F.sum(points).cast("long").alias("threat_score"),
        F.count(F.lit(1)).alias("alert_count"),
        F.max("detected_at").alias("last_seen"),
        F.array_sort(F.collect_set("attack_type")).alias("attack_types"),
    )


def reconcile_counters(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Sources whose stored counters differ from those the alert log supports.

    A missing side counts as zero. status is only_stored, only_log or differs.
    """
    both = stored.select(
        "ip_source",
        F.col("threat_score").alias("stored_score"),
        F.col("alert_count").alias("stored_count"),
        F.lit(None).cast("long").alias("log_score"),
        F.lit(None).cast("long").alias("log_count"),
        F.lit(True).alias("in_stored"),
        F.lit(False).alias("in_log"),
    ).unionByName(
        rebuilt.select(
            "ip_source",
            F.lit(None).cast("long").alias("stored_score"),
            F.lit(None).cast("long").alias("stored_count"),
            F.col("threat_score").alias("log_score"),
            F.col("alert_count").alias("log_count"),
            F.lit(False).alias("in_stored"),
            F.lit(True).alias("in_log"),
        )
    )
    agg = both.groupBy("ip_source").agg(
        F.coalesce(F.sum("stored_score"), F.lit(0)).cast("long").alias("stored_score"),
        F.coalesce(F.sum("log_score"), F.lit(0)).cast("long").alias("log_score"),
        F.coalesce(F.sum("stored_count"), F.lit(0)).cast("long").alias("stored_count"),
        F.coalesce(F.sum("log_count"), F.lit(0)).cast("long").alias("log_count"),
        F.max("in_stored").alias("in_stored"),
        F.max("in_log").alias("in_log"),
    )
    status = (
        F.when(~F.col("in_log"), "only_stored")
        .when(~F.col("in_stored"), "only_log")
        .otherwise("differs")
    )
    return agg.filter(
        (F.col("stored_score") != F.col("log_score")) | (F.col("stored_count") != F.col("log_count"))
    ).select(
        "ip_source", "stored_score", "log_score", "stored_count", "log_count", status.alias("status")
    )


def threat_view(counters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stored counters and profile side by side, one row per source present in either."""
    both = counters.select(
        "ip_source",
        "threat_score",
        "alert_count",
        F.lit(None).cast("timestamp").alias("last_seen"),
        F.lit(None).cast("array<string>").alias("attack_types"),
    ).unionByName(
        profiles.select(
            "ip_source",
            F.lit(None).cast("long").alias("threat_score"),
            F.lit(None).cast("long").alias("alert_count"),
            "last_seen",
            "attack_types",
        )
    )
    return both.groupBy("ip_source").agg(
        F.max("threat_score").alias("threat_score"),
        F.max("alert_count").alias("alert_count"),
        F.max("last_seen").alias("last_seen"),
        F.first("attack_types", ignorenulls=True).alias("attack_types"),
    ).withColumn(
        "n_types",
        F.when(F.col("attack_types").isNull(), F.lit(0)).otherwise(F.size("attack_types")).cast("int"),
    )


def top_risk_sources(counters: DataFrame, profiles: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` sources with the highest stored score, with their stored attack types.

    The ranking is a distributed top-k (each task keeps its best ``n``), and the result has
    at most ``n`` rows, so it is the side broadcast to the profile lookup.
    """
    top = counters.orderBy(
        F.col("threat_score").desc(), F.col("alert_count").desc(), F.col("ip_source").asc()
    ).limit(n)
    wanted = profiles.select("ip_source", "attack_types").join(
        F.broadcast(top.select("ip_source")), "ip_source", "left_semi"
    )
    ranked = top.join(wanted, "ip_source", "left")
    order = Window.orderBy(
        F.col("threat_score").desc(), F.col("alert_count").desc(), F.col("ip_source").asc()
    )
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "ip_source",
        "threat_score",
        "alert_count",
        "attack_types",
    )


def merge_addresses(counters: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per source address over both tables, and which written forms went into which.

    Forms of one address have their points and alerts added up and their attack types united. Text
    that is no address keeps a row of its own.
    """
    united = counters.unionByName(profiles, allowMissingColumns=True).withColumnRenamed("ip_source", "written")
    # Few texts come more than once, and each is normalised once.
    forms = united.select("written").distinct().select("written", F.coalesce(normalize_ip(F.col("written")), "written").alias("ip_source"))
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("attack_types"))))
    merged = united.join(forms, "written").groupBy("ip_source").agg(
        F.count_distinct("written").alias("written_forms"),
        F.coalesce(F.sum("threat_score"), F.lit(0)).cast("long").alias("threat_score"),
        F.coalesce(F.sum("alert_count"), F.lit(0)).cast("long").alias("alert_count"),
        F.max("last_seen").alias("last_seen"),
        types.alias("attack_types"),
    )
    return merged.withColumn("attack_types", F.when(F.size("attack_types") > 0, F.col("attack_types"))), forms

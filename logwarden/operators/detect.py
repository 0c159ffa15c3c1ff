"""The detectors: brute force, volume and signatures, plus their union.

Every detector is a ``DataFrame -> DataFrame`` function over log records (the tolerant log,
or a stream of it). Besides the alert columns, each keeps ``first_seen`` and ``last_seen``:
the earliest and latest event time of the records behind the alert, which later steps use as
detection time and for first sightings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BRUTE_FORCE_TYPE, DEFAULT_CONFIG, VOLUME_TYPE, DetectionConfig
from ..functions.parsing import bytes_to_long, capped_long_sum, capped_window_sum
from ..functions.signatures import family_matches, severity_of_type
from ..sources.messages import exploded_hits

# Columns of one alert in the common schema shared by all detectors.
ALERT_COLUMNS = (
    "detector",
    "alert_type",
    "severity",
    "source_ip",
    "dest_ip",
    "window_start",
    "partition",
    "offset",
    "amount",
)

SIGNATURE_COLUMNS = (
    "partition",
    "offset",
    "source_ip",
    "protocol",
    "user_agent",
    "request_path",
    "alert_type",
    "severity",
)


def _earliest(col: str) -> Column:
    """Value of ``col`` on the earliest record of a group: repeatable, unlike ``first``."""
    return F.min_by(F.col(col), F.struct("timestamp", "partition", "offset"))


def brute_force_alerts(
    log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Blocked attempts per tumbling window, source and destination, at or above the threshold.

    ``action`` must equal the blocked label exactly. NULL addresses form their own groups.
    ``extra_keys`` (such as a micro-batch id) are added to the group keys, so attempts in
    different values of them never add up. The partial aggregation before the shuffle keeps
    one row per group per task, so a source sending a large share of all traffic does not
    overload one reducer.
    """
    window = F.window("timestamp", config.brute_force_window)
    grouped = (
        log.filter(F.col("action") == F.lit(config.blocked_action))
        .groupBy(*extra_keys, window.alias("window"), "source_ip", "dest_ip")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _earliest("protocol").alias("protocol"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("attempts") >= config.brute_force_threshold)
    )
    return grouped.select(
        *extra_keys,
        "source_ip",
        "dest_ip",
        F.col("window.start").alias("window_start"),
        "attempts",
        "protocol",
        F.lit(BRUTE_FORCE_TYPE).alias("alert_type"),
        F.lit(config.severity_by_type.get(BRUTE_FORCE_TYPE, "high")).alias("severity"),
        F.concat(
            F.lit("brute force detected : "),
            F.col("attempts").cast("string"),
            F.lit(" attempts targeted to "),
            F.col("dest_ip"),
        ).alias("description"),
        "first_seen",
        "last_seen",
    )


def volume_alerts(
    log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Bytes per tumbling window and source, whatever the action, at or above the threshold.

    Unreadable byte counts are skipped and negative ones subtract; the exact sum is clamped
    to the 64-bit range rather than wrapping.
    """
    window = F.window("timestamp", config.volume_window)
    # The state of running streams holds decimal sums.
    capped_sum = capped_long_sum if log.isStreaming else capped_window_sum
    grouped = (
        log.groupBy(*extra_keys, window.alias("window"), "source_ip")
        .agg(
            capped_sum(bytes_to_long(F.col("bytes_transferred"))).alias("volume_transferred"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("volume_transferred") >= config.volume_threshold)
    )
    return grouped.select(
        *extra_keys,
        "source_ip",
        F.col("window.start").alias("window_start"),
        "volume_transferred",
        F.lit(VOLUME_TYPE).alias("alert_type"),
        F.lit("high").alias("severity"),
        F.concat(
            F.lit("volume attack detected : "),
            F.col("volume_transferred").cast("string"),
            F.lit(" bytes transferred"),
        ).alias("description"),
        "first_seen",
        "last_seen",
    )


def sliding_brute_force_alerts(
    log: DataFrame,
    length_seconds: int = 60,
    slide_seconds: int = 10,
    threshold: int = DEFAULT_CONFIG.brute_force_threshold,
    blocked_action: str = DEFAULT_CONFIG.blocked_action,
) -> DataFrame:
    """Blocked attempts per sliding window [s, s + length) for every multiple s of the slide.

    Records are first counted per (source, destination, bucket), where the bucket is the
    greatest common divisor of length and slide; only those counts are then fanned out to
    the windows covering each bucket. The fan-out therefore grows with the number of busy
    buckets, not with the number of records.
    """
    bucket = math.gcd(length_seconds, slide_seconds)
    us = F.unix_micros("timestamp")
    counts = (
        log.filter(F.col("action") == F.lit(blocked_action))
        .filter(F.col("timestamp").isNotNull())
        .groupBy(
            "source_ip", "dest_ip", F.floor(us / F.lit(bucket * 1_000_000)).alias("bucket")
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    start = F.col("bucket") * bucket
    first_k = F.floor((start - length_seconds) / F.lit(slide_seconds)) + 1
    last_k = F.floor(start / F.lit(slide_seconds))
    return (
        counts.select(
            "source_ip", "dest_ip", "n", F.explode(F.sequence(first_k, last_k)).alias("k")
        )
        .groupBy("source_ip", "dest_ip", "k")
        .agg(F.sum("n").alias("attempts"))
        .filter(F.col("attempts") >= threshold)
        .select(
            "source_ip",
            "dest_ip",
            F.timestamp_seconds(F.col("k") * slide_seconds).alias("window_start"),
            "attempts",
        )
    )


def family_alerts(log: DataFrame, family, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert per record matching any rule of one signature family."""
    return log.filter(family_matches(family)).select(
        *SIGNATURE_COLUMNS[:6],
        F.lit(family.alert_type).alias("alert_type"),
        severity_of_type(F.lit(family.alert_type), config.severity_by_type).alias("severity"),
        F.col("timestamp").alias("first_seen"),
    )


def signature_alerts(
    log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The bag union of all signature families, computed in one scan of the records.

    Each record yields one alert per matching family (zero to four with the built-in rules):
    the labels of the matching families are put in an array and exploded, which gives the
    same rows as a union of per-family filters without reading the input once per family.
    ``carry`` names further input columns to keep on each alert.
    """
    hits = exploded_hits(log, matching_types(config.families), *SIGNATURE_COLUMNS[:6], "timestamp", *carry)
    return alerts_of_hits(hits, config, carry)


def _signature_hits(log: DataFrame, config: DetectionConfig, carry: tuple[str, ...]) -> DataFrame:
    """The signature alerts without the texts that matched, from ``matched`` where the log has it."""
    if "matched" not in log.columns:
        return signature_alerts(log, config, carry)
    return log.select("*", F.explode("matched").alias("alert_type")).select(
        "partition", "offset", "source_ip", *carry, "alert_type",
        severity_of_type(F.col("alert_type"), config.severity_by_type).alias("severity"), F.col("timestamp").alias("first_seen"),
    )


def raises(log: DataFrame, family) -> Column:
    """True for the records of ``log`` that match a signature family."""
    return F.array_contains("matched", family.alert_type) if "matched" in log.columns else family_matches(family)


def matching_types(families) -> Column:
    """The alert type of every signature family that a record matches, NULL for the others."""
    return F.array(*[F.when(family_matches(f), F.lit(f.alert_type)) for f in families])


def alerts_of_hits(
    hits: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Signature alerts from records with a matching alert type each, as ``hit``."""
    return hits.select(
        *SIGNATURE_COLUMNS[:6],
        *carry,
        F.col("hit").alias("alert_type"),
        severity_of_type(F.col("hit"), config.severity_by_type).alias("severity"),
        F.col("timestamp").alias("first_seen"),
    )


def all_alerts(
    log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Every alert of the three detectors in one schema, duplicates kept.

    Columns: ``ALERT_COLUMNS`` plus ``extra_keys``, ``first_seen`` and ``last_seen``.
    Columns that do not apply to a detector are NULL. A log with a column ``matched``, the alert types
    of each record's signatures, needs no user agents and request paths.
    """
    null_ts = F.lit(None).cast("timestamp")
    # What names a record: a message's partition and offset, or a file and line in their place.
    partition, offset = (F.lit(None).cast(log.schema[name].dataType).alias(name) for name in ("partition", "offset"))
    brute = brute_force_alerts(log, config, extra_keys).select(
        F.lit("brute_force").alias("detector"),
        "alert_type",
        "severity",
        "source_ip",
        "dest_ip",
        "window_start",
        partition,
        offset,
        F.col("attempts").alias("amount"),
        *extra_keys,
        "first_seen",
        "last_seen",
    )
    volume = volume_alerts(log, config, extra_keys).select(
        F.lit("volume").alias("detector"),
        "alert_type",
        "severity",
        "source_ip",
        F.lit(None).cast("string").alias("dest_ip"),
        "window_start",
        partition,
        offset,
        F.col("volume_transferred").alias("amount"),
        *extra_keys,
        "first_seen",
        "last_seen",
    )
    pattern = _signature_hits(log, config, extra_keys).select(
        F.lit("pattern").alias("detector"),
        "alert_type",
        "severity",
        "source_ip",
        F.lit(None).cast("string").alias("dest_ip"),
        null_ts.alias("window_start"),
        "partition",
        "offset",
        F.lit(None).cast("long").alias("amount"),
        *extra_keys,
        "first_seen",
        F.col("first_seen").alias("last_seen"),
    )
    return brute.unionByName(volume).unionByName(pattern)

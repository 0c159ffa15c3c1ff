"""Reports over the cleaned log and the landed topic: traffic, exposure, lag, skew, anomalies.

All of them are group-by aggregations with map-side partial aggregation; where two
aggregates at the same grain are needed they are united and re-aggregated rather than
joined, and where a window is used its partition holds a bounded number of rows (hours of
one source, alert types, a top-k list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SIGNATURE_FAMILIES
from ..functions.parsing import bytes_to_long, capped_long_sum, evaluated_once, utc_day, utc_hour
from ..functions.signatures import family_matches
from ..operators import detect
from ..operators.sessions import gap_sessions
from ..sources.messages import dedup_messages
from ..session import fresh_dir
from .tables import Tables

_MINUTE_US = 60 * 1_000_000
_HOUR_US = 60 * _MINUTE_US
_DAY_US = 24 * _HOUR_US


def _whole_seconds(micros):
    """Micro-seconds as whole seconds, truncated toward zero."""
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")


def _matched_types():
    """Array of the signature alert types a record raises (empty when none)."""
    return F.filter(
        F.array(*[F.when(family_matches(f), F.lit(f.alert_type)) for f in SIGNATURE_FAMILIES]),
        lambda x: x.isNotNull(),
    )


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and distinct sources per UTC hour, protocol and action."""
    log = Tables(spark, data_dir).tolerant()
    return log.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "protocol", "action").agg(
        F.count(F.lit(1)).alias("records"),
        capped_long_sum(bytes_to_long(F.col("bytes_transferred"))).alias("bytes"),
        F.count_distinct("source_ip").alias("sources"),
    )


def dest_host_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: records, blocked attempts, blocked sources and brute-force alerts."""
    log = Tables(spark, data_dir).tolerant()
    blocked = F.col("action") == F.lit(DEFAULT_CONFIG.blocked_action)
    traffic = (
        log.filter(F.col("dest_ip").isNotNull())
        .groupBy("dest_ip")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(blocked).alias("blocked"),
            F.count_distinct(F.when(blocked, F.col("source_ip"))).alias("blocked_sources"),
        )
    )
    alerts = (
        detect.brute_force_alerts(log)
        .filter(F.col("dest_ip").isNotNull())
        .groupBy("dest_ip")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.sum("attempts").alias("attempts"))
    )
    zero = F.lit(0).cast("long")
    both = traffic.select(
        "dest_ip", "records", "blocked", "blocked_sources",
        zero.alias("n_alerts"), zero.alias("attempts"), F.lit(True).alias("seen"),
    ).unionByName(
        alerts.select(
            "dest_ip", zero.alias("records"), zero.alias("blocked"), zero.alias("blocked_sources"),
            "n_alerts", F.col("attempts").cast("long"), F.lit(False).alias("seen"),
        )
    )
    return (
        both.groupBy("dest_ip")
        .agg(
            F.sum("records").cast("long").alias("records"),
            F.sum("blocked").cast("long").alias("blocked"),
            F.sum("blocked_sources").cast("long").alias("blocked_sources"),
            F.sum("n_alerts").cast("long").alias("brute_force_alerts"),
            F.sum("attempts").cast("long").alias("attempts_in_alerts"),
            F.max("seen").alias("seen"),
        )
        .filter(F.col("seen"))
        .drop("seen")
    )


def source_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and UTC day: records, blocked, bytes, distinct destinations, signature alerts.

    Signature alerts are counted per record while scanning (the number of families it
    matches), so no join with a separate alert table is needed.
    """
    log = Tables(spark, data_dir).tolerant().filter(F.col("source_ip").isNotNull())
    total = capped_long_sum(bytes_to_long(F.col("bytes_transferred")))
    return log.groupBy("source_ip", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("action") == F.lit(DEFAULT_CONFIG.blocked_action)).alias("blocked"),
        F.coalesce(total, F.lit(0).cast("long")).alias("bytes"),
        F.count_distinct("dest_ip").alias("dests"),
        F.sum(F.size(_matched_types())).cast("long").alias("signature_alerts"),
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition and lag bucket: records and the largest lag in whole seconds."""
    log = Tables(spark, data_dir).tolerant(with_broker_time=True)
    lag = F.unix_micros("broker_time") - F.unix_micros("timestamp")
    bucket = (
        F.when(lag < -5 * _MINUTE_US, "future")
        .when(lag <= _MINUTE_US, "on_time")
        .when(lag <= _HOUR_US, "minutes")
        .when(lag <= _DAY_US, "hours")
        .otherwise("days")
    )
    return (
        log.select("partition", bucket.alias("bucket"), lag.alias("lag"))
        .groupBy("partition", "bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag"))
        .select("partition", "bucket", "records", _whole_seconds(F.col("max_lag")).alias("max_lag_seconds"))
    )


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, keys, and the share of the most frequent key.

    Messages are first counted per (partition, key); the top key is then picked with an
    aggregate (largest count, then smallest key bytes), never by sorting a partition's keys.
    """
    msgs = dedup_messages(Tables(spark, data_dir).messages().select("partition", "offset", "key"))
    per_key = msgs.groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    rank = F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("k"))
    agg = per_key.groupBy("partition").agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_keys"),
        F.count("key").alias("keys"),
        F.min(F.when(F.col("key").isNotNull(), rank)).alias("top"),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
    )
    return agg.select(
        "partition",
        "messages",
        "null_keys",
        "keys",
        F.col("top.k").alias("top_key"),
        F.coalesce(-F.col("top.neg_n") / F.col("messages"), F.lit(0.0)).alias("top_share"),
        "min_offset",
        "max_offset",
    )


def detector_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (signature alert type or 'none', analyst label), with the share per type."""
    log = Tables(spark, data_dir).tolerant()
    types = _matched_types()
    rows = log.select(
        F.explode(F.when(F.size(types) > 0, types).otherwise(F.array(F.lit("none")))).alias("alert_type"),
        F.coalesce(F.col("threat_label"), F.lit("unlabelled")).alias("threat_label"),
    )
    counts = rows.groupBy("alert_type", "threat_label").agg(F.count(F.lit(1)).alias("records"))
    per_type = Window.partitionBy("alert_type")
    return counts.withColumn("share", F.col("records") / F.sum("records").over(per_type))


def top_attack_paths(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` request paths with the most signature alerts, with records, sources and types.

    Each record contributes its number of matching families, so alerts and records are
    plain sums per path, with no distinct count over exploded alerts; the ranking is a
    distributed top-k.
    """
    log = Tables(spark, data_dir).tolerant()
    records = log.select("request_path", "source_ip", _matched_types().alias("types")).filter(
        F.size("types") > 0
    )
    # The set of type combinations per path is bounded (one per subset of families).
    per_path = records.groupBy("request_path").agg(
        F.sum(F.size("types")).cast("long").alias("alerts"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("source_ip").alias("sources"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("attack_types"),
    )
    ranking = (F.col("alerts").desc(), F.col("request_path").asc_nulls_last())
    top = per_path.orderBy(*ranking).limit(n)
    order = Window.orderBy(*ranking)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "request_path", "alerts", "records", "sources", "attack_types",
    )


def source_volume_anomalies(spark: SparkSession, data_dir: str, min_hours: int = 24,
                            z_threshold: float = 3.0) -> DataFrame:
    """Source-hours whose bytes are at least ``z_threshold`` deviations above the source's norm.

    Bytes are summed per (source, hour) first; the per-source statistics then run over at
    most one row per hour of that source, however much traffic it sends.
    """
    log = Tables(spark, data_dir).tolerant().filter(F.col("source_ip").isNotNull())
    hourly = log.groupBy("source_ip", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.coalesce(capped_long_sum(bytes_to_long(F.col("bytes_transferred"))), F.lit(0).cast("long"))
        .alias("bytes")
    )
    # Exact mean (decimal sum), then a second pass for the variance: byte sums near the
    # 64-bit cap would lose all precision in a one-pass sum of squares.
    per_source = Window.partitionBy("source_ip")
    with_mean = hourly.select(
        "*",
        F.count(F.lit(1)).over(per_source).alias("hours"),
        (
            F.sum(F.col("bytes").cast("decimal(38,0)")).over(per_source).cast("double")
            / F.count(F.lit(1)).over(per_source)
        ).alias("mean_bytes"),
    )
    dev = F.col("bytes").cast("double") - F.col("mean_bytes")
    stats = with_mean.withColumn("sd", F.sqrt(F.avg(dev * dev).over(per_source)))
    z = (F.col("bytes").cast("double") - F.col("mean_bytes")) / F.col("sd")
    return (
        stats.filter((F.col("hours") >= min_hours) & (F.col("sd") > 0))
        .withColumn("z", z)
        .filter(F.col("z") >= z_threshold)
        .select("source_ip", "hour", "bytes", "mean_bytes", "z")
    )


def late_record_quarantine(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200,
                           future_seconds: int = 300) -> DataFrame:
    """Cleaned records event-time detection does not count (late ones and clock faults),
    written to their own table and read back."""
    log = Tables(spark, data_dir).tolerant(with_broker_time=True)
    lag = F.unix_micros("broker_time") - F.unix_micros("timestamp")
    reason = F.when(lag > lateness_seconds * 1_000_000, "late").when(
        lag < -future_seconds * 1_000_000, "clock_fault"
    )
    out = fresh_dir(spark, "late_records")
    (
        log.select(
            "partition", "offset", "source_ip",
            F.col("timestamp").alias("event_time"), "broker_time",
            _whole_seconds(lag).alias("lag_seconds"), reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
        .write.parquet(out)
    )
    return spark.read.parquet(out)


def approx_distinct_sources_per_dest(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per destination: exact record count and a HyperLogLog++ estimate of distinct sources.

    The sketch is merged across tasks, so memory per destination stays fixed however many
    sources contact it; ``rsd`` 0.01 keeps the estimate well inside 5 %.
    """
    log = Tables(spark, data_dir).tolerant().filter(F.col("dest_ip").isNotNull())
    return log.groupBy("dest_ip").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("source_ip", rsd).cast("double").alias("est_sources"),
    )


def approx_bytes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per record, per protocol.

    ``percentile_approx`` merges fixed-size summaries across tasks; its rank error is at
    most 1/``accuracy`` of the group size.
    """
    log = Tables(spark, data_dir).tolerant()
    b = bytes_to_long(F.col("bytes_transferred"))
    rows = log.select("protocol", b.alias("b")).filter(F.col("b").isNotNull())
    q = F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("protocol").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "protocol", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_sources(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` sources sending the most records, with their counts.

    Counting is one pass with map-side partial counts per task; the top ``k`` are then
    taken with a distributed top-k, so only ``k`` rows per task reach the final merge. The
    counts are exact, which is within any stated error.
    """
    log = Tables(spark, data_dir).tolerant().filter(F.col("source_ip").isNotNull())
    counts = log.groupBy("source_ip").agg(F.count(F.lit(1)).cast("double").alias("est_records"))
    return counts.orderBy(F.col("est_records").desc(), F.col("source_ip").asc()).limit(k)


def source_attack_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Per source, sessions of signature-alerting records separated by more than the gap.

    Records are reduced to one row each (with the alert types they raised) and written before
    sessionising, which reads them several times, and sessions are found by ``gap_sessions``, which spreads a busy source
    over its time buckets.
    """
    found = evaluated_once(_matched_types(), lambda types: F.array(F.when(F.size(types) > 0, types)))
    hits = Tables(spark, data_dir).hits(found, "source_ip").withColumnRenamed("hit", "types")
    path = fresh_dir(spark, "matching_records")
    hits.filter(F.col("source_ip").isNotNull()).write.parquet(path)
    records = spark.read.parquet(path)
    sessions = gap_sessions(records, ("source_ip",), "timestamp", ("partition", "offset"), gap_seconds)
    # A set of type combinations is bounded (at most one per subset of families).
    return sessions.groupBy("source_ip", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.size("types")).cast("long").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("attack_types"),
    )

"""Detection queries over the cleaned log of a data folder."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SIGNATURE_FAMILIES, DetectionConfig
from ..functions.parsing import utc_day
from ..functions.signatures import family_matches, rule_matches
from ..operators import detect
from ..operators.batches import arrival_batch, summarize_batches
from ..operators.rules import rule_alerts, validate_rules
from .tables import Tables

_BRUTE_COLUMNS = (
    "source_ip", "dest_ip", "window_start", "attempts", "protocol", "alert_type", "severity",
    "description",
)
_VOLUME_COLUMNS = (
    "source_ip", "window_start", "volume_transferred", "alert_type", "severity", "description",
)


def brute_force_alerts(spark: SparkSession, data_dir: str,
                       config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blocked attempts per one-minute window, source and destination, five or more."""
    return detect.brute_force_alerts(Tables(spark, data_dir).tolerant(), config).select(*_BRUTE_COLUMNS)


def volume_alerts(spark: SparkSession, data_dir: str,
                  config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bytes per ten-second window and source, 10 MiB or more."""
    return detect.volume_alerts(Tables(spark, data_dir).tolerant(), config).select(*_VOLUME_COLUMNS)


def _family(name: str):
    return next(f for f in SIGNATURE_FAMILIES if f.name == name)


def _signature_alerts(spark: SparkSession, data_dir: str, families, config: DetectionConfig) -> DataFrame:
    hits = Tables(spark, data_dir).hits(detect.matching_types(families), *detect.SIGNATURE_COLUMNS[:6])
    return detect.alerts_of_hits(hits, config).select(*detect.SIGNATURE_COLUMNS)


def _family_query(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return _signature_alerts(spark, data_dir, (_family(name),), DEFAULT_CONFIG)

    return query


scanner_tool_alerts = _family_query("tool")
scanner_tool_alerts.__doc__ = "Records whose user agent names a known scanning tool."
sql_injection_alerts = _family_query("sql")
sql_injection_alerts.__doc__ = "Records whose request path matches an SQL-injection signature."
xss_alerts = _family_query("xss")
xss_alerts.__doc__ = "Records whose request path holds a script-injection signature."
path_traversal_alerts = _family_query("traversal")
path_traversal_alerts.__doc__ = "Records whose request path holds a directory-traversal signature."


def signature_alerts(spark: SparkSession, data_dir: str,
                     config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """All four signature families over the same records, one alert per matching family."""
    return _signature_alerts(spark, data_dir, config.families, config)


def all_alerts(spark: SparkSession, data_dir: str,
               config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every alert of the brute-force, volume and signature detectors in one schema."""
    log = Tables(spark, data_dir).shared_matched(config)
    return detect.all_alerts(log, config).select(*detect.ALERT_COLUMNS)


def sliding_brute_force_alerts(spark: SparkSession, data_dir: str, length_seconds: int = 60,
                               slide_seconds: int = 10, threshold: int = 5) -> DataFrame:
    """Brute force on one-minute windows sliding every ten seconds."""
    log = Tables(spark, data_dir).tolerant()
    return detect.sliding_brute_force_alerts(log, length_seconds, slide_seconds, threshold)


def batch_scoped_alerts(spark: SparkSession, data_dir: str,
                        config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Brute-force and volume windows evaluated separately inside each five-second batch."""
    log = arrival_batch(Tables(spark, data_dir).shared_tolerant(with_broker_time=True))
    keys = ("batch_id",)
    brute = detect.brute_force_alerts(log, config, keys).select(
        "batch_id", "alert_type", "source_ip", "dest_ip", "window_start",
        F.col("attempts").alias("amount"),
    )
    volume = detect.volume_alerts(log, config, keys).select(
        "batch_id", "alert_type", "source_ip", F.lit(None).cast("string").alias("dest_ip"),
        "window_start", F.col("volume_transferred").alias("amount"),
    )
    return brute.unionByName(volume)


def batch_summary(spark: SparkSession, data_dir: str,
                  config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per five-second batch: records received and alerts of each detector, zeros included."""
    log = arrival_batch(Tables(spark, data_dir).shared_tolerant(with_broker_time=True))
    return summarize_batches(log, detect.all_alerts(log, config, ("batch_id",)))


def bounded_head(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per five-second batch, its ``n`` records with the smallest (partition, offset).

    A batch holds five seconds of arrivals, so the window sorts a bounded group.
    """
    log = arrival_batch(Tables(spark, data_dir).tolerant(with_broker_time=True))
    order = Window.partitionBy("batch_id").orderBy("partition", "offset")
    return (
        log.withColumn("rn", F.row_number().over(order))
        .filter(F.col("rn") <= n)
        .select("batch_id", "partition", "offset", "timestamp", "source_ip", "action", "request_path")
    )


def _rules_found(rules: list[Column]) -> Column:
    """The array of ``rules``, one column each; NULL for records that match no family, which are most."""
    some = functools.reduce(operator.or_, [family_matches(family) for family in SIGNATURE_FAMILIES])
    return F.when(some, F.array(*rules))


def signature_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each built-in signature rule fires, and from how many sources.

    Every rule is evaluated once per record in a single scan; the matching rule numbers are
    exploded and counted, with exact distinct sources per rule.
    """
    hits = []
    catalogue = []
    for family in SIGNATURE_FAMILIES:
        for no, pattern in enumerate(family.rules, start=1):
            catalogue.append((family.name, no))
            hits.append(
                F.when(rule_matches(family.field, pattern),
                       F.struct(F.lit(family.name).alias("family"), F.lit(no).alias("rule_no")))
            )
    matched = Tables(spark, data_dir).hits(_rules_found(hits), "source_ip").select("hit.family", "hit.rule_no", "source_ip")
    counts = matched.groupBy("family", "rule_no").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("source_ip").alias("sources")
    )
    rules = spark.createDataFrame(catalogue, "family string, rule_no int")
    return rules.join(F.broadcast(counts), ["family", "rule_no"], "left").select(
        "family",
        "rule_no",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("sources", F.lit(0)).cast("long").alias("sources"),
    )


def signature_rule_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and built-in signature rule: matching records and distinct sources.

    Shows when a rule turns noisy, for instance after a change in the traffic it sees.
    Same single scan as ``signature_rule_hits``; days without hits are not listed.
    """
    hits = [
        F.when(rule_matches(family.field, pattern),
               F.struct(F.lit(family.name).alias("family"), F.lit(no).alias("rule_no")))
        for family in SIGNATURE_FAMILIES
        for no, pattern in enumerate(family.rules, start=1)
    ]
    return (
        Tables(spark, data_dir).hits(_rules_found(hits), "source_ip")
        .groupBy(utc_day(F.col("timestamp")).alias("day"), F.col("hit.family").alias("family"), F.col("hit.rule_no").alias("rule_no"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source_ip").alias("sources"))
    )


def rule_precision_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in signature rules by the share of their hits that analysts labelled as attacks.

    Hits without a label count as not flagged. Rules without hits are listed with neither
    precision nor rank; equal precisions share a rank.
    """
    rules = [(family, no, pattern) for family in SIGNATURE_FAMILIES for no, pattern in enumerate(family.rules, start=1)]
    flagged = F.coalesce(F.col("threat_label").isin("malicious", "suspicious"), F.lit(False))
    found = _rules_found([F.when(rule_matches(f.field, pattern), n) for n, (f, _, pattern) in enumerate(rules)])
    matched = Tables(spark, data_dir).hits(found, "threat_label").select(
        flagged.alias("flagged"), F.col("threat_label").isNull().alias("unlabelled"), F.col("hit").alias("rule")
    )
    counts = matched.groupBy("rule").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("flagged").alias("flagged"), F.count_if("unlabelled").alias("unlabelled")
    )
    every = spark.createDataFrame([(n, f.name, no) for n, (f, no, _) in enumerate(rules)], "rule int, family string, rule_no int")
    found = every.join(F.broadcast(counts), "rule", "left").fillna(0, ["records", "flagged", "unlabelled"])
    precision = F.when(F.col("records") > 0, F.col("flagged") / F.col("records"))
    rank = F.rank().over(Window.orderBy(F.col("precision").desc_nulls_last()))
    return found.withColumn("precision", precision).select(
        "family", "rule_no", "records", "flagged", "unlabelled", "precision",
        F.when(F.col("precision").isNotNull(), rank).alias("rank"),
    )


def watch_rule_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator-supplied rules split into accepted and rejected, with the reason."""
    return validate_rules(Tables(spark, data_dir).watch_rules()).select("rule_id", "status", "reason")


def watch_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted operator rules applied to the cleaned log: one alert per record and rule."""
    tables = Tables(spark, data_dir)
    return rule_alerts(tables.tolerant(), validate_rules(tables.watch_rules()))

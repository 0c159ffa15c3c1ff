"""Operator-supplied signature rules: validation and matching.

Rules are configuration: a short table that operators edit. Validation runs as a Spark job
over that table; regular expressions are checked by compiling them in the JVM with the same
engine ``rlike`` uses. Matching then turns the accepted rules into literal ``rlike``
expressions evaluated in one scan of the log, the same way built-in signatures are, instead
of pairing every record with every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ..config import SEVERITY_POINTS

RULE_FIELDS = ("user_agent", "request_path")

# Rules searched in one scan of the log; a longer rule table takes more scans.
RULES_PER_SCAN = 500


def validate_rules(rules: DataFrame) -> DataFrame:
    """Every rule with status accepted or rejected and the first reason that applies.

    Reasons: disabled, bad_field, null_pattern, invalid_pattern, unknown_severity, and
    duplicate (an enabled rule with a smaller id has the same field, pattern and case flag).
    """
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern"))
    earlier = (
        Window.partitionBy("field", "pattern", "ignore_case")
        .orderBy("rule_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_enabled = F.min(F.when(F.col("enabled"), F.col("rule_id"))).over(earlier)
    reason = (
        F.when(~F.col("enabled"), "disabled")
        .when(~F.col("field").isin(*RULE_FIELDS), "bad_field")
        .when(F.col("pattern").isNull(), "null_pattern")
        .when(compiled.isNull(), "invalid_pattern")
        .when(~F.col("severity").isin(*SEVERITY_POINTS), "unknown_severity")
        .when(earlier_enabled.isNotNull(), "duplicate")
    )
    return rules.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )


def rule_alerts(log: DataFrame, validated: DataFrame) -> DataFrame:
    """One alert per (record, accepted rule) match, with the rule's type, severity and points.

    The accepted rules are read to the driver to become literal expressions.
    """
    accepted = validated.filter(F.col("status") == "accepted").select(
        "rule_id", "field", "pattern", "ignore_case", "alert_type", "severity"
    )
    rules = sorted(accepted.collect(), key=lambda r: r["rule_id"])
    found = _alerts_of(log, rules[:RULES_PER_SCAN])
    for start in range(RULES_PER_SCAN, len(rules), RULES_PER_SCAN):
        found = found.unionByName(_alerts_of(log, rules[start : start + RULES_PER_SCAN]))
    return found


def _alerts_of(log: DataFrame, rules: list[Row]) -> DataFrame:
    hits = []
    for r in rules:
        pattern = ("(?i)" if r["ignore_case"] else "") + r["pattern"]
        matches = F.coalesce(F.col(r["field"]).rlike(pattern), F.lit(False))
        hits.append(
            F.when(
                matches,
                F.struct(
                    F.lit(r["rule_id"]).cast("long").alias("rule_id"),
                    F.lit(r["alert_type"]).alias("alert_type"),
                    F.lit(r["severity"]).alias("severity"),
                    F.lit(SEVERITY_POINTS[r["severity"]]).cast("int").alias("points"),
                ),
            )
        )
    schema = "partition int, offset bigint, rule_id bigint, source_ip string, alert_type string, severity string, points int"
    if not hits:
        return log.sparkSession.createDataFrame([], schema)
    return (
        log.select("partition", "offset", "source_ip", F.explode(F.array(*hits)).alias("hit"))
        .filter(F.col("hit").isNotNull())
        .select("partition", "offset", "hit.rule_id", "source_ip", "hit.alert_type",
                "hit.severity", "hit.points")
    )

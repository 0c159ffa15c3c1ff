"""Schemas of the topic messages, the log record and the stored result tables."""

from __future__ import annotations

from pyspark.sql import types as T

from .config import LOG_FIELDS

# One message as a topic source returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# The JSON payload: ten nullable text fields, matched by exact key name.
LOG_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])

# Raw CSV log lines, one row per line of a file.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Stored per-source counters.
COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("ip_source", T.StringType()),
        T.StructField("threat_score", T.LongType()),
        T.StructField("alert_count", T.LongType()),
    ]
)

# Stored per-source profiles.
PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("ip_source", T.StringType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("attack_types", T.ArrayType(T.StringType())),
    ]
)

# The alert log as stored.
ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("ip_source", T.StringType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

"""Queries that read the landed topic and turn messages into clean log records.

Each function takes a SparkSession and the folder holding the tables, and returns the
query's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import LOG_FIELDS
from ..functions.addresses import normalize_ip
from ..functions.parsing import (
    bytes_to_long,
    decode_utf8,
    parse_log_json,
    parse_time_strict,
    parse_time_tolerant,
)
from ..sources.messages import (
    decode_payloads,
    dedup_messages,
    parse_messages,
    rejected_messages,
)
from ..operators.sessions import gap_sessions
from ..session import fresh_dir
from .tables import Tables

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic message (partition, offset), removing copies the landing wrote twice."""
    return dedup_messages(Tables(spark, data_dir).messages()).select(*MESSAGE_COLUMNS)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's payload as UTF-8 text; messages without payload are dropped."""
    msgs = Tables(spark, data_dir).messages().select("partition", "offset", "value")
    return dedup_messages(decode_payloads(msgs))


def log_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message parsed into the ten text fields; bad payloads give NULL fields."""
    return dedup_messages(parse_messages(Tables(spark, data_dir).messages()))


def timestamp_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time read with the exact pattern; anything else is NULL, no row removed."""
    parsed = parse_messages(Tables(spark, data_dir).messages())
    return dedup_messages(
        parsed.select("partition", "offset", parse_time_strict(F.col("timestamp")).alias("event_time"))
    )


def timestamp_parse_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time read after deleting every character but digits, '-', 'T' and ':'."""
    parsed = parse_messages(Tables(spark, data_dir).messages())
    return dedup_messages(
        parsed.select(
            "partition", "offset", parse_time_tolerant(F.col("timestamp")).alias("event_time")
        )
    )


def bytes_to_long_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte count of each distinct message as a 64-bit integer, the way detectors read it."""
    parsed = parse_messages(Tables(spark, data_dir).messages())
    return dedup_messages(
        parsed.select("partition", "offset", bytes_to_long(F.col("bytes_transferred")).alias("bytes"))
    )


def valid_log_filter(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """The tolerant log: distinct messages with a payload and a parsable (cleaned) event time.

    The rows dropped at each filter are counted in the same pass that computes the result,
    into ``observation`` (read it with ``observation.get`` after an action): distinct
    messages, dropped without payload, dropped without timestamp text, dropped with a time
    that does not parse, and kept.
    """
    observation = observation or Observation("cleaning")
    msgs = Tables(spark, data_dir).messages()
    parsed = msgs.select(
        "partition",
        "offset",
        F.col("value").isNotNull().alias("has_payload"),
        parse_log_json(decode_utf8(F.col("value"))).alias("_log"),
    ).select("partition", "offset", "has_payload", "_log.*")
    ts = parse_time_tolerant(F.col("timestamp"))
    counted = dedup_messages(parsed).observe(
        observation,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("has_payload")).alias("dropped_null_payload"),
        F.count_if(F.col("has_payload") & F.col("timestamp").isNull()).alias("dropped_no_timestamp"),
        F.count_if(F.col("timestamp").isNotNull() & ts.isNull()).alias("dropped_bad_timestamp"),
        F.count_if(ts.isNotNull()).alias("kept"),
    )
    return (
        counted.withColumn("timestamp", ts)
        .filter(F.col("timestamp").isNotNull())
        .select("partition", "offset", *LOG_FIELDS)
    )


def rejected_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message the cleaning drops, with the reason and the raw payload,
    written to a quarantine table and read back."""
    out = fresh_dir(spark, "rejected_messages")
    rejected_messages(Tables(spark, data_dir).messages()).write.parquet(out)
    return spark.read.parquet(out)


def producer_retry_dedup(spark: SparkSession, data_dir: str, within_seconds: int = 900) -> DataFrame:
    """Messages that are not producer retries.

    A message is a retry if an earlier message (by broker time, partition, offset) has the
    same key and value and arrived at most ``within_seconds`` before it. That holds exactly
    when the previous copy is that close, so the messages that stay are the first rows of
    chains of copies no more than ``within_seconds`` apart. ``gap_sessions`` finds the chains,
    which spreads a payload repeated very often (tombstones of one key, say) over its time
    buckets instead of sorting it in one task. It only gets a digest of each payload; the
    payloads themselves are shuffled once, to remove the landing's copies.
    """
    path = fresh_dir(spark, "distinct_messages")
    columns = ("partition", "offset", "key", "value", "timestamp")
    together = Tables(spark, data_dir).messages().select(*columns).repartition("partition", "offset")
    dedup_messages(together).filter("timestamp IS NOT NULL").write.parquet(path)
    msgs = spark.read.parquet(path)
    # A digest of each digest: NULL is told from any bytes, and no byte can move from key to value.
    digests = [F.coalesce(F.sha2(F.col(c), 256), F.lit("null")) for c in ("key", "value")]
    payload = F.unhex(F.sha2(F.concat_ws(",", *digests), 256)).alias("payload")
    sent = msgs.select("partition", "offset", "timestamp", payload).withColumn("short", F.xxhash64("payload"))
    # A payload whose short hash comes once was sent once.
    again = sent.groupBy("short").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("short")
    sent = sent.join(again, "short", "left_semi").drop("short")
    chained = gap_sessions(sent, ("payload",), "timestamp", ("partition", "offset"), within_seconds)
    first = (F.col("session_start") == F.col("timestamp")) & (F.col("session_tiebreak") == F.struct("partition", "offset"))
    retries = chained.filter(~first).select(F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    same = F.col("partition").eqNullSafe(F.col("_partition")) & F.col("offset").eqNullSafe(F.col("_offset"))
    return msgs.join(retries, same, "left_anti").select(*columns)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys that payloads carry, how often, and whether they belong to the schema.

    Each payload that is a JSON object is read as a VARIANT and exploded as a map from key
    to value, so keys of any name and value kind are counted without a fixed schema.
    """
    msgs = dedup_messages(Tables(spark, data_dir).messages().select("partition", "offset", "value"))
    as_map = F.try_variant_get(F.try_parse_json(decode_utf8(F.col("value"))), "$", "map<string,variant>")
    entries = msgs.select(F.explode(as_map).alias("key_name", "v")).select(
        "key_name", (F.schema_of_variant("v") == F.lit("STRING")).alias("is_string")
    )
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_string")).alias("string_values"),
        F.count_if(~F.col("is_string")).alias("other_values"),
    ).select(
        "key_name",
        "messages",
        F.col("key_name").isin(*LOG_FIELDS).alias("in_schema"),
        "string_values",
        "other_values",
    )


def source_ip_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's source address in one canonical text form, or NULL if it is no address."""
    log = Tables(spark, data_dir).tolerant()
    norm = normalize_ip(F.col("source_ip"))
    return log.select(
        "partition", "offset", "source_ip", norm.alias("ip_norm"), norm.isNotNull().alias("valid")
    )

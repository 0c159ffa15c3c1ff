"""Reading landed topic messages and turning them into log records.

A message is identified by (partition, offset). The landing may hold a message twice; every
reader here removes such copies. Parsing and filtering are deterministic per message, so
they run *before* the de-duplicating shuffle: only the narrow, already-filtered columns a
caller needs cross the network, never the raw JSON payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    decode_utf8,
    parse_log_json,
    parse_time_strict,
    parse_time_tolerant,
)
from ..schemas import MESSAGE_SCHEMA

MESSAGE_ID = ("partition", "offset")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed messages as stored, copies included."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies are equal in every column, so any one is kept."""
    # Dealt by id first, rows are sorted once for the comparison, not on both sides of the shuffle.
    # Offsets come first in that sort: they tell most messages apart, and partitions are few.
    return messages.repartition(*MESSAGE_ID).dropDuplicates(["offset", "partition"])


def decode_payloads(messages: DataFrame, drop_null: bool = True) -> DataFrame:
    """partition, offset and the payload text; messages without payload are dropped."""
    out = messages
    if drop_null:
        out = out.filter(F.col("value").isNotNull())
    return out.select("partition", "offset", decode_utf8(F.col("value")).alias("log_fragment"))


def parse_messages(messages: DataFrame, carry_broker_time: bool = False) -> DataFrame:
    """partition, offset and the ten payload fields as text; bad payloads give NULL fields.

    NULL payloads are kept (with NULL fields). With ``carry_broker_time`` the message's
    arrival time is kept as ``broker_time``. The payload is parsed into one struct column
    that is then expanded: selecting each field from the parse directly lets the optimizer
    split it into one JSON parse per field.
    """
    carried = [F.col("timestamp").alias("broker_time")] if carry_broker_time else []
    return messages.select(
        "partition", "offset", *carried, parse_log_json(decode_utf8(F.col("value"))).alias("_log")
    ).select("partition", "offset", *(["broker_time"] if carry_broker_time else []), "_log.*")


def tolerant_log(messages: DataFrame, with_broker_time: bool = False) -> DataFrame:
    """The cleaned log every detector reads: one row per distinct message that survives cleaning.

    Columns: partition, offset, timestamp (event time) and the nine other fields exactly as
    parsed; with ``with_broker_time`` also ``broker_time``, the message's arrival time.

    Payloads and times are parsed once, before the de-duplicating shuffle, and only the fields a
    caller uses go through it. The time filter is applied after the de-duplication: a filter
    cannot move below that aggregate, so it reads the parsed columns instead of parsing again.
    """
    parsed = parse_messages(messages.filter(F.col("value").isNotNull()), with_broker_time)
    timed = parsed.withColumn("timestamp", parse_time_tolerant(F.col("timestamp")))
    return dedup_messages(timed).filter(F.col("timestamp").isNotNull())


def matched_log(messages: DataFrame, found: Column, *columns: str) -> DataFrame:
    """``columns`` of the tolerant log, and what the array ``found`` holds for each record but NULL.

    That column is called ``matched``. It is worked out before the de-duplication, so the texts that
    are searched need not be shuffled. Copies are removed with all fields in one column, as Spark
    carries every column of its own through that aggregate at a cost per row.
    """
    parsed = parse_messages(messages.filter(F.col("value").isNotNull()))
    matched = parsed.select(*columns, found.alias("matched")).withColumn("timestamp", parse_time_tolerant(F.col("timestamp")))
    fields = [name for name in matched.columns if name not in MESSAGE_ID]
    kept = dedup_messages(matched.select(*MESSAGE_ID, F.struct(*fields).alias("_record"))).select(*MESSAGE_ID, "_record.*")
    return kept.select(*matched.columns).filter(F.col("timestamp").isNotNull()).withColumn("matched", F.array_compact("matched"))


def exploded_hits(records: DataFrame, found: Column, *columns: str) -> DataFrame:
    """(*columns, place, hit): a row for every element of the array ``found`` but NULL.

    The array is a column of its own first: there Spark works out once what its elements share,
    such as a text in lower case, but not inside a generator.
    """
    placed = F.transform("_found", lambda hit, place: F.struct(place.alias("place"), hit.alias("hit")))
    hits = F.filter(placed, lambda one: one["hit"].isNotNull())
    return records.select(*columns, found.alias("_found")).select(*columns, F.explode(hits).alias("_hit")).select(*columns, "_hit.place", "_hit.hit")


def tolerant_hits(messages: DataFrame, found: Column, *columns: str) -> DataFrame:
    """(partition, offset, timestamp, *columns, hit): what was found in each record of the tolerant log.

    ``found`` is an array over the record's fields; each of its elements but NULL is a hit. It is
    worked out before the de-duplication, so records without hits are not shuffled. The place in
    the array tells a record's hits apart, equal ones too.
    """
    parsed = parse_messages(messages.filter(F.col("value").isNotNull()))
    kept = dict.fromkeys((*MESSAGE_ID, "timestamp", *columns))
    return (
        exploded_hits(parsed, found, *kept)
        .dropDuplicates([*MESSAGE_ID, "place"])
        .drop("place")
        .withColumn("timestamp", parse_time_tolerant(F.col("timestamp")))
        .filter(F.col("timestamp").isNotNull())
    )


def strict_log(messages: DataFrame, with_broker_time: bool = False) -> DataFrame:
    """Every distinct message parsed without cleaning; unparsable times become NULL."""
    parsed = parse_messages(messages, with_broker_time)
    return parsed.withColumn("timestamp", parse_time_strict(F.col("timestamp"))).dropDuplicates(
        list(MESSAGE_ID)
    )


def _reject_reason() -> Column:
    """Why the cleaning drops a message with its ``value`` and the parsed ``log``; NULL if it is kept."""
    time = F.col("log.timestamp")
    return (
        F.when(F.col("value").isNull(), "null_payload")
        .when(F.col("log").isNull(), "malformed")
        .when(time.isNull(), "missing_timestamp")
        .when(parse_time_tolerant(time).isNull(), "bad_timestamp")
    )


def judged_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message with its ten fields, and the ``reason`` and ``value`` of rejected ones.

    For jobs that want both the records and what ``rejected_messages`` lists, from one parse.
    """
    parsed = messages.select("partition", "offset", "value", parse_log_json(decode_utf8(F.col("value"))).alias("log"))
    judged = parsed.select("*", _reject_reason().alias("reason"))
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return dedup_messages(judged.select("partition", "offset", "log.*", "reason", value))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message the tolerant cleaning drops, with the first reason that applies.

    Reasons: null_payload, malformed (not a JSON object), missing_timestamp (no exact
    ``timestamp`` key or a JSON null) and bad_timestamp (cleaned text does not parse). The
    reasons are decided on the same parse the cleaning uses, so a message is either here or
    in the tolerant log, never both and never neither.
    """
    return (
        messages.select("partition", "offset", "value", parse_log_json(decode_utf8(F.col("value"))).alias("log"))
        # Exploded, as a filter on a plain column would move below it and parse each payload again.
        .select("partition", "offset", F.explode(F.array(_reject_reason())).alias("reason"), "value")
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(list(MESSAGE_ID))
    )

"""Micro-batches defined by arrival time.

A streaming job triggered every few seconds sees, in one micro-batch, the messages that
arrived during that trigger. Numbering batches by the broker's arrival time makes that
grouping a column, so batch-scoped results can be computed (and checked) over a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIGGER_SECONDS = 5


def arrival_batch(log: DataFrame, seconds: int = TRIGGER_SECONDS, time_col: str = "broker_time") -> DataFrame:
    """Adds ``batch_id``: the trigger interval of ``seconds`` during which the message arrived."""
    return log.withColumn(
        "batch_id", F.floor(F.unix_micros(time_col) / F.lit(seconds * 1_000_000)).cast("long")
    )


def summarize_batches(log: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per batch: records received and alerts of each detector, zeros included.

    ``log`` and ``alerts`` carry ``batch_id``; ``alerts`` a ``detector`` column. Both are
    aggregated per batch, then united and re-aggregated by batch, which needs no join.
    """
    zero = F.lit(0).cast("long")
    received = log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_received"))
    per_detector = alerts.groupBy("batch_id").agg(
        F.count_if(F.col("detector") == "brute_force").alias("brute_force"),
        F.count_if(F.col("detector") == "volume").alias("volume"),
        F.count_if(F.col("detector") == "pattern").alias("pattern"),
    )
    both = received.select(
        "batch_id", "rows_received", zero.alias("brute_force"), zero.alias("volume"), zero.alias("pattern")
    ).unionByName(
        per_detector.select("batch_id", zero.alias("rows_received"), "brute_force", "volume", "pattern")
    )
    return both.groupBy("batch_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_received", "brute_force", "volume", "pattern")]
    ).filter(F.col("rows_received") > 0)

"""Gap-based sessions (chains of rows no more than a gap apart) that stay safe under skew.

A plain window partitioned by the session key sorts all of a key's rows in one task; a
source sending a large share of all traffic would then sit in one task. Here rows are
partitioned by (key, time bucket) instead, so a busy key is spread over as many tasks as it
has buckets. What crosses a bucket edge is carried by two small per-bucket summaries (one
row per key and bucket), which are joined back on the same (key, bucket) partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600


def gap_sessions(
    rows: DataFrame,
    keys: tuple[str, ...],
    time_col: str,
    tiebreak: tuple[str, ...],
    gap_seconds: int,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Adds ``session_start`` and ``session_tiebreak`` to each row.

    Within each key, rows are ordered by ``time_col`` then ``tiebreak``; a row starts a new
    session when it is the key's first or comes more than ``gap_seconds`` after the previous
    row. ``session_start`` is the start row's time and ``session_tiebreak`` a struct of its
    tiebreak columns, which together identify the session. Key columns must not be NULL.

    ``bucket_seconds`` bounds what one task sorts: a key's rows of one bucket. It may be
    smaller or larger than the gap; the per-bucket summaries carry sessions across edges.
    Smaller buckets spread a hot key further at the cost of more (tiny) summary rows.
    """
    gap_us = gap_seconds * 1_000_000
    bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    part = [*keys, "_bucket"]
    in_bucket = Window.partitionBy(*part).orderBy(time_col, *tiebreak)
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)

    d = rows.select("*", bucket).withColumn("_prev", F.lag(time_col).over(in_bucket))

    edges = d.groupBy(*part).agg(F.max(time_col).alias("_last"))
    edges = edges.select(*part, F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))
    d = d.join(edges, part)

    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    starts = prev.isNull() | (F.unix_micros(time_col) - F.unix_micros(prev) > F.lit(gap_us))
    marker = F.when(
        starts,
        F.struct(F.col(time_col).alias("t"), F.struct(*tiebreak).alias("tb")),
    )
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_start", F.last(marker, ignorenulls=True).over(running))

    carried = d.groupBy(*part).agg(F.max(marker).alias("_last_start"))
    carried = carried.select(
        *part, F.last("_last_start", ignorenulls=True).over(before).alias("_carried")
    )
    d = d.join(carried, part)
    start = F.coalesce(F.col("_start"), F.col("_carried"))
    return d.select(
        *rows.columns,
        start["t"].alias("session_start"),
        start["tb"].alias("session_tiebreak"),
    )

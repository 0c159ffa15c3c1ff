"""As-of joins: for every row, the nearest earlier (or later) row of another table.

A window partitioned by the join key would sort all rows of a busy key in one task. Here a task
sorts a key's rows of one time bucket; what earlier buckets leave behind is one row per key and
bucket, carried forward and joined back on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_before(
    rows: DataFrame,
    others: DataFrame,
    keys: tuple[str, ...],
    within_seconds: int | None = None,
    after: bool = False,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """``rows`` with ``found``: the latest row of ``others`` strictly before each, as a struct.

    Both tables have the ``keys`` (rows with a NULL key find nothing) and a timestamp ``at``;
    ``others`` also has ``partition`` and ``offset``, and of equal times the smallest of these is
    taken. ``after`` looks for the earliest row at the same time or later instead. Rows further away
    than ``within_seconds`` do not count. ``found`` is NULL where there is none.
    """
    place = F.unix_micros("at") * (-1 if after else 1)
    bucket = F.floor(F.col("_place") / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    other = F.struct(
        place.alias("place"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), F.struct(*others.columns).alias("row")
    )
    left = rows.select(*keys, place.alias("_place"), F.struct(*rows.columns).alias("_row"))
    right = others.select(*keys, place.alias("_place"), other.alias("_other"))
    both = left.unionByName(right, allowMissingColumns=True).dropna(subset=list(keys)).select("*", bucket)

    part = [*keys, "_bucket"]
    so_far = Window.partitionBy(*part).orderBy("_place").rangeBetween(Window.unboundedPreceding, 0 if after else -1)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*part).agg(F.max("_other").alias("_last")).select(*part, F.max("_last").over(earlier).alias("_carried"))
    near = both.withColumn("_near", F.max("_other").over(so_far)).filter("_row IS NOT NULL").join(carried, part)
    nearest = F.coalesce("_near", "_carried")
    close = F.lit(True) if within_seconds is None else F.col("_place") - nearest["place"] <= within_seconds * 1_000_000
    found = near.select("_row.*", F.when(close, nearest["row"]).alias("found"))
    missing = rows.filter(" OR ".join(f"{key} IS NULL" for key in keys))
    return found.unionByName(missing, allowMissingColumns=True)

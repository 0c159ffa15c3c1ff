"""Hourly traffic summaries that can be added up over any range of hours.

Counts are exact. Distinct sources and byte sizes are kept as mergeable sketches, so a summary
stays a few kilobytes however busy its hour was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import bytes_to_long, utc_hour

#: Registers (as a power of two): the standard error of distinct counts is about 0.8 %.
SOURCE_REGISTERS = 14
#: Size of the quantile sketches: ranks are off by 0.5 % at most in 99 of 100 cases.
SIZE_ITEMS = 1000

ROLLUP_SCHEMA = "dest_ip string, hour timestamp, records bigint, sources binary, n bigint, sizes binary, piece string"


def hourly_rollup(log: DataFrame) -> DataFrame:
    """One summary per destination host and UTC hour; records without a host are left out."""
    size = bytes_to_long(F.col("bytes_transferred"))
    return (
        log.filter("dest_ip IS NOT NULL")
        .groupBy("dest_ip", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            # The sketch skips empty text, which is a source like any other.
            F.hll_sketch_agg(F.concat(F.lit("="), "source_ip"), SOURCE_REGISTERS).alias("sources"),
            F.count(size).alias("n"),
            F.kll_sketch_agg_bigint(size, F.lit(SIZE_ITEMS)).alias("sizes"),
        )
    )


def store_rollup(log: DataFrame, path: str, piece: str) -> None:
    """Adds the summaries of one piece of the log to the table at ``path``.

    Pieces are parts of the log without common records, such as a day's new messages. Earlier ones
    are not read, and storing a piece again replaces it.
    """
    rows = hourly_rollup(log).withColumn("piece", F.lit(piece))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("piece").parquet(path)


def combine(rollup: DataFrame, *keys: str | Column) -> DataFrame:
    """The keys with records, est_sources, n, p50 and p99 over all their summaries."""
    merged = rollup.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).cast("double").alias("est_sources"),
        F.sum("n").alias("n"),
        F.kll_merge_agg_bigint(F.when(F.col("n") > 0, F.col("sizes"))).alias("_sizes"),
    )
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("_sizes", F.lit(q)))
    return merged.withColumn("p50", quantile(0.50)).withColumn("p99", quantile(0.99)).drop("_sizes")


def traffic_between(rollup: DataFrame, start, end) -> DataFrame:
    """Per host, its traffic in the hours from ``start`` up to, but without, ``end``."""
    return combine(rollup.filter((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end))), "dest_ip")


def traffic_per_span(rollup: DataFrame) -> DataFrame:
    """Per host, its traffic of every UTC day and of every week from Monday on."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / F.lit(86_400)).cast("int"))
    spans = F.array(
        F.struct(F.lit("day").alias("span"), day.alias("span_start")), F.struct(F.lit("week").alias("span"), F.trunc(day, "week").alias("span_start"))
    )
    return combine(rollup.select("*", F.inline(spans)), "dest_ip", "span", "span_start")

"""Replay-safe outputs: the alert log and the per-source tables.

Every write is keyed by the id of the batch that produced it and replaces exactly that
batch's partitions (dynamic partition overwrite), so writing a batch again, after a retry or
a restart, leaves the tables as they were. The per-source tables are kept as per-batch
deltas plus snapshots that are pure functions of the stored tables and the deltas, so they
are absolute values rather than blind increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import utc_day
from ..functions.signatures import points_of_severity
from ..operators import scoring
from ..schemas import COUNTERS_SCHEMA, PROFILES_SCHEMA


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """One batch's rows of a table partitioned by batch, in place of an earlier attempt's."""
    _overwrite_partitions(rows.withColumn("batch", F.lit(batch_id).cast("long")), path, "batch")


def append_alert_log(records: DataFrame, path: str, batch_id: int, stream: str = "detect") -> None:
    """Writes one batch's alert records, partitioned by detection date, stream and batch.

    Rewriting the same batch of the same stream replaces its own partitions only, so a
    replay adds nothing. Callers skip empty batches before calling.
    """
    out = (
        records.withColumn("detected_date", utc_day(F.col("detected_at")))
        .withColumn("stream", F.lit(stream))
        .withColumn("batch", F.lit(batch_id).cast("long"))
    )
    _overwrite_partitions(out, path, "detected_date", "stream", "batch")


def write_source_deltas(alerts: DataFrame, path: str, batch_id: int, stream: str = "detect") -> None:
    """One batch's per-source totals (score, count, last sighting, types), keyed by batch.

    Both aggregates are computed in one pass over the batch's alerts.
    """
    points = F.coalesce(points_of_severity(F.col("severity")), F.lit(0))
    delta = (
        alerts.filter(F.col("source_ip").isNotNull())
        .groupBy(F.col("source_ip").alias("ip_source"))
        .agg(
            F.sum(points).cast("long").alias("threat_score"),
            F.count(F.lit(1)).alias("alert_count"),
            F.max("last_seen").alias("last_seen"),
            F.array_sort(F.collect_set("alert_type")).alias("attack_types"),
        )
        .withColumn("stream", F.lit(stream))
        .withColumn("batch", F.lit(batch_id).cast("long"))
    )
    _overwrite_partitions(delta, path, "stream", "batch")


# Per-batch per-source totals, as written by ``write_source_deltas``.
DELTA_SCHEMA = (
    "ip_source string, threat_score bigint, alert_count bigint, last_seen timestamp, "
    "attack_types array<string>, stream string, batch bigint"
)
# One row per stream and snapshot: the last batch of that stream the snapshot includes.
MANIFEST_SCHEMA = "stream string, batch bigint, seq bigint"


def prepare_source_tables(spark: SparkSession, deltas_path: str, manifest_path: str) -> None:
    """Creates the (empty) delta and manifest tables of a job if they do not exist yet."""
    for path, schema in ((deltas_path, DELTA_SCHEMA), (manifest_path, MANIFEST_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _aggregate_deltas(deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    counters = deltas.groupBy("ip_source").agg(
        F.sum("threat_score").cast("long").alias("threat_score"),
        F.sum("alert_count").cast("long").alias("alert_count"),
    )
    # Types are exploded before collecting, so the set per source stays bounded by the
    # number of labels however many batches a source alerted in.
    profiles = deltas.select(
        "ip_source", "last_seen", F.explode("attack_types").alias("attack_type")
    ).groupBy("ip_source").agg(
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.collect_set("attack_type")).alias("attack_types"),
    )
    return counters, profiles


def snapshot_sources(
    spark: SparkSession,
    stored_counters: DataFrame,
    stored_profiles: DataFrame,
    deltas_path: str,
    counters_out: str,
    profiles_out: str,
    manifest_path: str,
) -> tuple[DataFrame, DataFrame]:
    """The latest per-source snapshots, extended by every delta written since.

    Snapshots are numbered folders (``seq=N``); a manifest records, per stream, the last
    batch each one includes. A new snapshot starts from the previous one (or from the
    stored tables) and adds only newer deltas, so its cost follows the new alerts, not the
    whole history. With nothing new the previous snapshot is returned unchanged; deltas are
    idempotent per batch, so a replayed batch is never added twice.
    """
    prepare_source_tables(spark, deltas_path, manifest_path)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    last = manifest.agg(F.max("seq")).first()[0]
    if last is None:  # no snapshot yet: start from the stored tables
        last, covered, base_c, base_p = -1, {}, stored_counters, stored_profiles
    else:
        covered = {r["stream"]: r["batch"] for r in manifest.filter(F.col("seq") == last).collect()}
        base_c = spark.read.schema(COUNTERS_SCHEMA).parquet(f"{counters_out}/seq={last}")
        base_p = spark.read.schema(PROFILES_SCHEMA).parquet(f"{profiles_out}/seq={last}")
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(deltas_path)
    # Plain predicates on the partition columns, so covered batches are pruned, not read.
    newer = ~F.col("stream").isin(*covered) if covered else F.lit(True)
    for stream, batch in covered.items():
        newer = newer | ((F.col("stream") == F.lit(stream)) & (F.col("batch") > F.lit(batch)))
    fresh = deltas.filter(newer)
    if fresh.isEmpty():
        return base_c, base_p
    new_c, new_p = _aggregate_deltas(fresh)
    seq = last + 1
    scoring.merge_counters(base_c, new_c).write.mode("overwrite").parquet(f"{counters_out}/seq={seq}")
    scoring.merge_profiles(base_p, new_p).write.mode("overwrite").parquet(f"{profiles_out}/seq={seq}")
    # The manifest row is written last: a snapshot without one is never read.
    (
        deltas.groupBy("stream").agg(F.max("batch").alias("batch"))
        .withColumn("seq", F.lit(seq))
        .write.mode("append").parquet(manifest_path)
    )
    return (
        spark.read.schema(COUNTERS_SCHEMA).parquet(f"{counters_out}/seq={seq}"),
        spark.read.schema(PROFILES_SCHEMA).parquet(f"{profiles_out}/seq={seq}"),
    )

"""Queries that learn from the cleaned log: label prediction, source clusters, campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SIGNATURE_FAMILIES
from ..functions.parsing import utc_hour
from ..operators import detect, learning
from ..operators.graph import connected_components
from ..session import checkpointed, fresh_dir
from ..sources.messages import matched_log
from .tables import Tables


#: Records that the classifier learns from and is tuned on, at most.
TRAINING_RECORDS = 2_000_000
#: Partitions of the classifier's training rows, whatever the cluster.
TRAINING_PARTITIONS = 64


def attack_campaign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force sources linked by hitting the same host in the same UTC hour, as campaigns.

    Each source belongs to the groups (destination, hour) of its alerts; connected
    components over that membership are the campaigns, named by their smallest source.
    """
    alerts = detect.brute_force_alerts(Tables(spark, data_dir).tolerant()).filter(
        F.col("source_ip").isNotNull() & F.col("dest_ip").isNotNull()
    )
    memberships = alerts.select(
        F.col("source_ip").alias("node"),
        F.struct("dest_ip", utc_hour(F.col("window_start")).alias("hour")).alias("group"),
    )
    return connected_components(memberships).select(
        F.col("node").alias("source_ip"), F.col("component").alias("campaign"), F.col("component_size").alias("campaign_size")
    )


def threat_label_classifier(spark: SparkSession, data_dir: str, holdout_every: int = 5) -> DataFrame:
    """Predicted analyst labels for held-out records (offset divisible by ``holdout_every``).

    A class-weighted random forest is fitted on most of the other labelled records; a
    quarter of them tunes per-class multipliers on the predicted probabilities for the best
    macro recall at an accuracy above the majority baseline. Of a large log both see a sample,
    picked by record id, of about ``TRAINING_RECORDS``. The forest draws its samples per
    partition, so rows are put in a fixed number of partitions and in order first: the same
    training data gives the same predictions on any number of cores. Without labelled records to
    learn from, predictions are NULL.
    """
    fields = ("partition", "offset", "timestamp", "protocol", "action", "threat_label", "log_type", "bytes_transferred")
    matched = matched_log(Tables(spark, data_dir).messages(), detect.matching_types(SIGNATURE_FAMILIES), *fields)
    log = matched.filter(F.col("threat_label").isin(*learning.LABELS))
    path = fresh_dir(spark, "label_features")
    learning.record_features(log).drop("matched").write.parquet(path)
    rows = spark.read.parquet(path)
    held_out = F.col("offset") % holdout_every == 0
    tuning = F.floor(F.col("offset") / holdout_every) % 4 == 0
    seen = rows.filter(~held_out)
    share = TRAINING_RECORDS / max(seen.count(), 1)
    if share < 1:
        seen = seen.filter(F.pmod(F.xxhash64("partition", "offset"), F.lit(1_000_000)) < int(share * 1_000_000))
    if seen.filter(~tuning).isEmpty():
        return rows.filter(held_out).select("partition", "offset", "threat_label", F.lit(None).cast("string").alias("predicted"))
    train = learning.with_class_weights(seen.filter(~tuning))
    train = train.repartition(TRAINING_PARTITIONS, "partition", "offset").sortWithinPartitions("partition", "offset")
    model = learning.label_classifier().fit(train)
    multipliers = learning.tune_multipliers(model, seen.filter(tuning))
    scored = learning.predict_labels(model, rows.filter(held_out), multipliers)
    return scored.select("partition", "offset", "threat_label", "predicted")


def source_behavior_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Sources grouped by traffic behaviour (volume, block rate, protocols, paths, signatures)."""
    feats = checkpointed(learning.source_features(Tables(spark, data_dir).tolerant()))
    clustered = feats.withColumn("cluster", F.lit(None)) if feats.isEmpty() else learning.behaviour_clusters(feats, k)
    return clustered.select(
        "source_ip", F.col("cluster").cast("int").alias("cluster"), "records", "bytes",
        "block_rate", "signature_rate", "distinct_paths", "distinct_dests",
        "tcp_share", "udp_share", "web_share", "ssh_share",
    )

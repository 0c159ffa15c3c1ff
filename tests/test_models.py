"""Learned queries: held-out label accuracy, campaigns and clusters on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwarden.catalog import QUERIES


def test_label_classifier_beats_majority_on_held_out_records(spark, data_root):
    scored = QUERIES["threat_label_classifier"](spark, f"{data_root}/sf0.01").cache()
    n = scored.count()
    correct = scored.filter(F.col("threat_label") == F.col("predicted")).count()
    majority = scored.groupBy("threat_label").count().agg(F.max("count")).first()[0]
    recalls = [
        r["recall"]
        for r in scored.groupBy("threat_label")
        .agg(F.avg((F.col("threat_label") == F.col("predicted")).cast("double")).alias("recall"))
        .collect()
    ]
    assert scored.filter(F.col("offset") % 5 != 0).count() == 0
    assert correct / n >= majority / n
    assert sum(recalls) / 3 >= 0.40
    again = QUERIES["threat_label_classifier"](spark, f"{data_root}/sf0.01")
    assert sorted(again.collect()) == sorted(scored.collect())


def test_campaigns_are_closed_under_links(spark, data_root):
    camp = QUERIES["attack_campaign_components"](spark, f"{data_root}/sf0.01")
    rows = camp.collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r["campaign"], []).append(r["source_ip"])
    for r in rows:
        assert r["campaign"] == min(sizes[r["campaign"]])
        assert r["campaign_size"] == len(sizes[r["campaign"]])


def test_every_source_gets_one_cluster(spark, data_root):
    clusters = QUERIES["source_behavior_clusters"](spark, f"{data_root}/sf0.001")
    assert clusters.count() == clusters.select("source_ip").distinct().count() > 0

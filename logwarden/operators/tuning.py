"""What analysts' labels say about the detectors: better thresholds and missing signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DetectionConfig
from ..functions.parsing import bytes_to_long, capped_long_sum
from ..functions.signatures import family_matches
from ..session import checkpointed

#: Analysts' labels of records that belong to an attack, and of the others.
FLAGGED, ORDINARY = ("malicious", "suspicious"), ("benign",)


def threshold_curve(log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per detector and threshold: alerts, how many have a flagged record, and their sources.

    Thresholds are blocked attempts or whole MiB. Groups are counted per level first, so the running
    totals go over one row per level that occurs.
    """
    flagged = F.coalesce(F.max(F.col("threat_label").isin(*FLAGGED)), F.lit(False)).cast("int").alias("flagged")
    brute = (
        log.filter(F.col("action") == config.blocked_action)
        .groupBy(F.window("timestamp", config.brute_force_window), "source_ip", "dest_ip")
        .agg(F.count(F.lit(1)).alias("threshold"), flagged)
    )
    volume = log.groupBy(F.window("timestamp", config.volume_window), "source_ip").agg(
        # Whole MiB: the sum without its lowest 20 bits.
        F.shiftright(capped_long_sum(bytes_to_long(F.col("bytes_transferred"))), 20).alias("threshold"), flagged
    )
    columns = ("source_ip", "threshold", "flagged")
    groups = brute.select(F.lit("brute_force").alias("detector"), *columns).unionByName(volume.select(F.lit("volume").alias("detector"), *columns))
    groups = checkpointed(groups.filter("threshold >= 1"))
    levels = groups.groupBy("detector", "threshold").agg(F.count(F.lit(1)).alias("alerts"), F.sum("flagged").alias("flagged"), F.lit(0).alias("sources"))
    # A source counts at every threshold up to its highest group.
    highest = groups.filter("source_ip IS NOT NULL").groupBy("detector", "source_ip").agg(F.max("threshold").alias("threshold"))
    sources = highest.groupBy("detector", "threshold").agg(F.lit(0).alias("alerts"), F.lit(0).alias("flagged"), F.count(F.lit(1)).alias("sources"))
    counts = levels.unionByName(sources).groupBy("detector", "threshold").agg(*[F.sum(c).alias(c) for c in ("alerts", "flagged", "sources")])
    above = Window.partitionBy("detector").orderBy(F.desc("threshold"))
    curve = counts.select("detector", "threshold", *[F.sum(c).over(above).alias(c) for c in ("alerts", "flagged", "sources")])
    return curve.withColumn("precision", F.col("flagged") / F.col("alerts"))


def _words(text: Column) -> Column:
    """Distinct runs of at least three ASCII letters, in lower case; encoded characters part them."""
    runs = F.regexp_extract_all(F.regexp_replace(text, "%[0-9A-Fa-f]{2}", " "), F.lit("[A-Za-z]{3,}"), 0)
    return F.array_distinct(F.transform(runs, F.lower))


def missed_terms(log: DataFrame, least_records: int = 5, least_lift: int = 2, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Words that mark flagged records which no signature caught, as candidates for new rules.

    ``lift`` compares the flagged share of a word's records with that of all labelled records that
    no signature caught.
    """
    caught = F.lit(False)
    for family in config.families:
        caught = caught | family_matches(family)
    missed = log.filter(F.col("threat_label").isin(*FLAGGED, *ORDINARY) & ~caught)
    fields = ("request_path", "user_agent")
    words = checkpointed(missed.select(F.col("threat_label").isin(*FLAGGED).alias("flagged"), *[_words(F.col(f)).alias(f) for f in fields]))
    total, flagged = words.agg(F.count(F.lit(1)), F.count_if("flagged")).first()
    found = None
    for name in fields:
        part = words.select(F.lit(name).alias("field"), F.explode(name).alias("word"), "flagged")
        found = part if found is None else found.unionByName(part)
    counts = found.groupBy("field", "word").agg(F.count(F.lit(1)).alias("records"), F.count_if("flagged").alias("flagged"))
    marked = F.col("flagged") * total >= least_lift * F.col("records") * flagged
    return counts.filter((F.col("records") >= least_records) & marked & F.lit(flagged > 0)).withColumn(
        "lift", F.col("flagged") / F.col("records") / F.lit(flagged / max(total, 1))
    )

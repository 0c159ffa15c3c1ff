"""Models over log records and sources, trained and applied with Spark ML.

Features are built with built-in expressions and Spark ML feature transformers (no Python
per row), and training runs distributed: random forests grow their trees from per-partition
histograms, k-means uses the parallel k-means|| initialisation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SIGNATURE_FAMILIES
from ..functions.parsing import bytes_to_long
from ..functions.signatures import family_matches
from .detect import raises

LABELS = ("benign", "suspicious", "malicious")
_CATEGORICAL = ("protocol", "action", "log_type")


def record_features(log: DataFrame) -> DataFrame:
    """Per-record model inputs: categorical fields, byte size, hour and signature flags."""
    b = bytes_to_long(F.col("bytes_transferred"))
    cols = [
        # Category names must be non-empty for the encoder's attribute names.
        *[
            F.when(F.col(c).isNull(), "<null>").when(F.col(c) == "", "<empty>").otherwise(F.col(c)).alias(f"{c}_cat")
            for c in _CATEGORICAL
        ],
        F.log1p(F.greatest(F.coalesce(b, F.lit(0)), F.lit(0)).cast("double")).alias("log_bytes"),
        (F.coalesce(b, F.lit(0)) < 0).cast("double").alias("negative_bytes"),
        b.isNull().cast("double").alias("unreadable_bytes"),
        (F.floor(F.unix_seconds("timestamp") / 3600) % 24).cast("double").alias("hour"),
        *[raises(log, f).cast("double").alias(f"sig_{f.name}") for f in SIGNATURE_FAMILIES],
    ]
    return log.select("*", *cols)


def label_classifier(num_trees: int = 60, max_depth: int = 10, seed: int = 11) -> Pipeline:
    """Pipeline predicting the analyst label from the other fields.

    A random forest over the categorical fields, byte size, hour of day and the four
    signature flags; trees capture how the signals combine. Training rows carry a
    ``weight`` column (see ``with_class_weights``) so rarer labels are not drowned by
    benign traffic. A fixed seed makes the fit repeatable.
    """
    indexers = [
        StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep")
        for c in _CATEGORICAL
    ]
    numeric = ["log_bytes", "negative_bytes", "unreadable_bytes", "hour",
               *[f"sig_{f.name}" for f in SIGNATURE_FAMILIES]]
    assembler = VectorAssembler(
        inputCols=[*[f"{c}_idx" for c in _CATEGORICAL], *numeric], outputCol="features"
    )
    label = StringIndexer(inputCol="threat_label", outputCol="label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=num_trees,
        maxDepth=max_depth, maxBins=64, seed=seed,
    )
    return Pipeline(stages=[*indexers, assembler, label, forest])


def with_class_weights(train: DataFrame, label_col: str = "threat_label", power: float = 0.5) -> DataFrame:
    """Adds ``weight``: (total rows / (classes x rows of the row's class)) ** ``power``.

    Power 1 fully balances the classes, 0 leaves them as they are; the default square root
    lifts the rare labels' recall without giving up overall accuracy.

    Class counts are one small aggregate (one row per label), so joining them back is a
    broadcast of at most a handful of rows.
    """
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    weights = counts.select(label_col, F.pow(total / (classes * F.col("n")), power).alias("weight"))
    return train.join(F.broadcast(weights), label_col)


def predict_labels(model, rows: DataFrame, multipliers: tuple[float, ...] | None = None) -> DataFrame:
    """Adds ``predicted``: the label whose (optionally re-weighted) probability is highest."""
    labels = model.stages[-2].labels
    scored = model.transform(rows)
    if multipliers is None:
        back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
        return back.transform(scored)
    probs = vector_to_array("probability")
    weighted = F.array(*[probs[i] * F.lit(m) for i, m in enumerate(multipliers)])
    best = F.array_position(weighted, F.array_max(weighted)) - 1
    names = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("predicted", names[best.cast("int")])


def tune_multipliers(
    model,
    validation: DataFrame,
    grid: tuple[float, ...] = (0.3, 0.5, 0.7, 1.0, 1.4, 2.0),
    margin: float = 0.01,
) -> tuple[float, ...]:
    """Per-class probability multipliers that maximise macro recall on ``validation``.

    Only settings whose accuracy stays at least ``margin`` above always predicting the
    most frequent label qualify; if none does, all multipliers are 1. Every grid point is scored in one distributed pass: each
    validation row carries an array with its prediction under every point of the fixed
    grid, which is exploded and counted; only one summary row per grid point and class
    reaches the driver.
    """
    labels = model.stages[-2].labels
    majority = labels.index("benign") if "benign" in labels else 0
    points = [
        tuple(1.0 if i == majority else g[j] for i, j in zip(range(len(labels)), _slots(len(labels), majority)))
        for g in _grid(grid, len(labels) - 1)
    ]
    probs = vector_to_array("probability")
    scored = model.transform(validation).select(
        F.col("label").cast("int").alias("y"), probs.alias("p")
    )

    def prediction(mult: tuple[float, ...]):
        weighted = F.array(*[F.col("p")[i] * F.lit(m) for i, m in enumerate(mult)])
        return (F.array_position(weighted, F.array_max(weighted)) - 1).cast("int")

    per = (
        scored.select("y", F.posexplode(F.array(*[prediction(m) for m in points])).alias("point", "yhat"))
        .groupBy("point", "y")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == F.col("yhat")).alias("hit"))
        .collect()
    )
    stats: dict[int, dict] = {}
    for r in per:
        d = stats.setdefault(r["point"], {"n": 0, "hit": 0, "recalls": [], "by_y": {}})
        d["n"] += r["n"]
        d["hit"] += r["hit"]
        d["recalls"].append(r["hit"] / r["n"])
        d["by_y"][r["y"]] = r["n"]
    best, best_recall = (1.0,) * len(labels), -1.0
    for k, d in sorted(stats.items()):
        baseline = max(d["by_y"].values()) / d["n"]
        if d["hit"] / d["n"] >= baseline + margin:
            macro = sum(d["recalls"]) / len(labels)
            if macro > best_recall:
                best, best_recall = points[k], macro
    return best


def _slots(n: int, skip: int) -> list[int]:
    out, j = [], 0
    for i in range(n):
        out.append(j if i != skip else 0)
        if i != skip:
            j += 1
    return out


def _grid(values: tuple[float, ...], dims: int) -> list[tuple[float, ...]]:
    combos: list[tuple[float, ...]] = [()]
    for _ in range(dims):
        combos = [c + (v,) for c in combos for v in values]
    return combos


def source_features(log: DataFrame) -> DataFrame:
    """Per-source behaviour: volume, block rate, protocol mix, path variety, signature rate.

    One aggregation per source with partial aggregation; the protocol mix uses the
    protocol names seen, each as a share of the source's records.
    """
    b = bytes_to_long(F.col("bytes_transferred"))
    sig = F.greatest(*[family_matches(f).cast("int") for f in SIGNATURE_FAMILIES])
    proto = F.coalesce(F.upper(F.trim("protocol")), F.lit("<null>"))
    return (
        log.filter(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.greatest(F.coalesce(b, F.lit(0)), F.lit(0)).cast("double")).alias("bytes"),
            F.avg(F.coalesce(F.col("action") == F.lit(DEFAULT_CONFIG.blocked_action), F.lit(False)).cast("double")).alias("block_rate"),
            F.avg(sig.cast("double")).alias("signature_rate"),
            F.approx_count_distinct("request_path", 0.05).alias("distinct_paths"),
            F.approx_count_distinct("dest_ip", 0.05).alias("distinct_dests"),
            F.avg((proto == "TCP").cast("double")).alias("tcp_share"),  # proto is never NULL
            F.avg((proto == "UDP").cast("double")).alias("udp_share"),
            F.avg(proto.isin("HTTP", "HTTPS").cast("double")).alias("web_share"),
            F.avg((proto == "SSH").cast("double")).alias("ssh_share"),
        )
    )


def behaviour_clusters(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means clusters of sources on standardised, log-scaled behaviour features."""
    scaled_inputs = features.select(
        "*",
        F.log1p("records").alias("log_records"),
        F.log1p("bytes").alias("log_bytes"),
        F.log1p("distinct_paths").alias("log_paths"),
        F.log1p("distinct_dests").alias("log_dests"),
    )
    inputs = ["log_records", "log_bytes", "block_rate", "signature_rate", "log_paths",
              "log_dests", "tcp_share", "udp_share", "web_share", "ssh_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(scaled_inputs)
    return model.transform(scaled_inputs)

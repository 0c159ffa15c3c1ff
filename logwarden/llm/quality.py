"""Quality scores from a small convolutional network over bytes, in numpy.

A text is read as UTF-8 bytes in overlapping chunks that cover it from start to end. Learned
filters look at every chunk, the strongest response of each filter is kept (max-pooling), and
one logistic unit combines them into the probability that the text is good. Chunks are scored
in bounded blocks, so a text of any length needs little memory. The network is trained on the
driver, on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .common import read_documents

#: Bytes in a chunk, and from one chunk to the next.
CHUNK, STEP = 16, 8
EMBEDDING, FILTERS = 8, 32
#: Chunks scored at once.
BLOCK = 1 << 14
#: Labelled rows of each class that training may use.
TRAINING_ROWS = 2000
EPOCHS = 8
#: Texts scoring lower are rejected.
THRESHOLD = 0.7


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks over the whole text, one row each; the last is padded with zeros."""
    count = max(1, -(-(len(text) - CHUNK) // STEP) + 1)
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNetwork:
    """Embedding, filters over chunks, max-pooling and a logistic unit."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.filters = rng.normal(0, 0.12, (CHUNK * EMBEDDING, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.2, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, pieces: np.ndarray) -> np.ndarray:
        return self.embedding[pieces].reshape(len(pieces), -1) @ self.filters

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter, and the chunk that gave it."""
        pieces = chunks(text)
        best = np.full(FILTERS, -np.inf, np.float32)
        where = np.zeros((FILTERS, CHUNK), np.uint8)
        for start in range(0, len(pieces), BLOCK):
            block = pieces[start : start + BLOCK]
            found = self.responses(block)
            at = found.argmax(0)
            top = found[at, np.arange(FILTERS)]
            where[top > best] = block[at[top > best]]
            best = np.maximum(best, top)
        return best, where

    def score(self, text: str | None) -> float:
        """Probability that a text is good; NULL is scored like an empty text."""
        pieces = chunks((text or "").encode())
        best = np.full(FILTERS, -np.inf, np.float32)
        for start in range(0, len(pieces), BLOCK):
            best = np.maximum(best, self.responses(pieces[start : start + BLOCK]).max(0))
        logit = np.tanh(best + self.shift) @ self.weights + self.bias[0]
        return float(1 / (1 + np.exp(-np.float64(logit))))

    def train(
        self, texts: list[str], labels: np.ndarray, importance: np.ndarray, epochs: int = EPOCHS, seed: int = 2
    ) -> None:
        """Fit by Adam, each text by its importance (1 on average).

        Only the chunks kept by max-pooling carry a gradient.
        """
        encoded = [text.encode() for text in texts]
        values = [self.embedding, self.filters, self.shift, self.weights, self.bias]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        rng, step, size = np.random.default_rng(seed), 0, 32
        for epoch in range(epochs):
            order = rng.permutation(len(encoded))
            for start in range(0, len(order), size):
                rows = order[start : start + size]
                pooled = [self.pooled(encoded[i]) for i in rows]
                best, where = np.stack([p[0] for p in pooled]), np.stack([p[1] for p in pooled])
                active = np.tanh(best + self.shift)
                error = (1 / (1 + np.exp(-(active @ self.weights + self.bias))) - labels[rows]) * importance[rows] / len(rows)
                into = error[:, None] * self.weights * (1 - active**2)
                seen = self.embedding[where].reshape(len(rows), FILTERS, -1)
                back = (into[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
                by_byte = np.zeros_like(self.embedding)
                np.add.at(by_byte, where.reshape(-1), back)
                gradients = [
                    by_byte,
                    np.einsum("rf,rfd->df", into, seen),
                    into.sum(0),
                    active.T @ error + 1e-4 * self.weights,
                    error.sum(keepdims=True),
                ]
                step += 1
                rate = 0.01 * (1 - epoch / epochs)
                for value, gradient, m, v in zip(values, gradients, first, second, strict=True):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient**2 - v)
                    value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> ByteNetwork:
    """A network trained on at most ``rows_per_class`` labelled documents of each class.

    The sample takes the lowest hashes of doc_id, so it is the same in every run. Held-out
    rows, NULL labels and labels without a document are left out. Without examples of both
    classes the network stays untrained and scores the share of good labels, or 0.5.
    """
    usable = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    counts = {r.quality: r["count"] for r in usable.filter("quality in (0, 1)").groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id"), F.col("quality")
    sample = [usable.filter(F.col("quality") == q).orderBy(*order).limit(rows_per_class) for q in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")
    examples = sorted((r.doc_id, r.quality, r.text or "") for r in chosen.collect())
    good = np.array([quality for _, quality, _ in examples], np.float32)
    network = ByteNetwork()
    if len(set(good)) == 2:
        # The sample may hold too many of the rarer class; importance restores the shares.
        share = counts[1] / (counts[0] + counts[1])
        importance = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
        network.train([text for _, _, text in examples], good, importance.astype(np.float32))
    else:
        network.weights[:] = 0
        share = (good.sum() + 1) / (len(good) + 2)
        network.bias[:] = np.log(share / (1 - share))
    return network


def score_column(spark: SparkSession, network: ByteNetwork):
    """A column function that scores texts with a trained network."""
    model = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.value.score, na_action=None).astype("float64")

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``quality_score``, by a network trained on ``labels``.

    NULL and empty texts get the score of an empty text; equal texts get equal scores.
    """
    score = score_column(docs.sparkSession, train_quality(docs, labels))
    return docs.withColumn("quality_score", score("text"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    score = score_column(docs.sparkSession, train_quality(docs, labels))
    return docs.filter(score("text") >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it passes."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score_quality(read_documents(spark, data_dir).select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )

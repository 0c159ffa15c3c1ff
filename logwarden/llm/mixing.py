"""Mixing sources to target weights by repeating and sampling documents.

Words are summed per source. Each source gets a target from its weight, capped at three times
its own words, and so a repetition rate (target / words). Every document is then taken
floor(rate) times, plus one more copy with probability equal to the rate's fraction, decided
by a hash of the document. The decision depends only on the document and a seed, so reruns
agree. Sources with few or very uneven documents can miss their target by chance; several
seeds are totalled per source and the one that comes nearest is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .common import join_lookup, read_documents, unit_interval

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_RATE = 3
#: Seeds tried per source.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Targets share the total of all sizes by weight. A target above ``max_rate`` times its
    source's size stops there and the excess is shared again by weight among the others.
    That fixed point is found in one pass: taken in order of cap per weight, a source is
    capped if its cap lies below its share of what the sources before it have left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    ranked = sizes.withColumns(
        {
            "weight": F.element_at(
                F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1
            ),
            "cap": F.col("source_size") * max_rate,
        }
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    shared = ranked.withColumn("level", left / F.sum("weight").over(onwards)).withColumn(
        "capped", F.col("cap") <= F.col("level") * F.col("weight")
    )
    # Below its cap, the first source finds the highest level; it holds for all that follow.
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return shared.select(
        "source",
        "source_size",
        F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight")).cast("double").alias("target"),
    )


def _copies(rate: Column, key: Column, seed: Column | int) -> Column:
    """floor(rate) copies, plus one if the document's draw under ``seed`` is below the fraction."""
    draw = unit_interval(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def source_rates(sized: DataFrame) -> DataFrame:
    """(source, source_size, target, rate, seed) from rows of (source, size, key)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = checkpointed(
        source_targets(sizes).withColumn(
            "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
        )
    )
    drawn = join_lookup(
        sized.withColumnRenamed("source", "of"), rates, F.col("of").eqNullSafe(F.col("source"))
    )
    misses = drawn.groupBy("source").agg(
        *[
            F.abs(F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), seed)) - F.first("target")).alias(f"s{seed}")
            for seed in range(SEEDS)
        ]
    )
    nearest = F.array_min(F.array(*[F.struct(F.col(f"s{seed}").alias("miss"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    seeds = misses.select(F.col("source").alias("of"), nearest["seed"].alias("seed"))
    return checkpointed(rates.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def with_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its size in words, its source's figures and ``copies``.

    A NULL text has no words. A NULL source is a source of its own, ordered last. A source
    without any word keeps each document once. Repeated rows get the same decision. Adds
    ``size``, ``source_size``, ``target`` and ``copies``; an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.xxhash64("doc_id", text)
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    sized = checkpointed(docs.select("source", size.alias("size"), key.alias("key")))
    rates = source_rates(sized).withColumnRenamed("source", "mix_source")
    mixed = join_lookup(docs.withColumn("size", size), rates, F.col("source").eqNullSafe(F.col("mix_source")))
    return mixed.withColumn("copies", _copies(F.col("rate"), key, F.col("seed"))).drop("mix_source", "rate", "seed")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document repeated as often as the mix takes it."""
    narrow = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("doc"))
    copies = with_copies(narrow).filter("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: its size and how many of its words the mix takes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        "source",
        "copies",
    )

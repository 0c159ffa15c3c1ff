"""Sharding through fixed virtual slots.

Records hash into a fixed number of virtual slots. Bytes are summed per slot, and a small
versioned map says which shard holds each slot. Rebalancing edits the map: slots stay where
they are unless their shard is over its fair share, so few records move. Only the map, never
larger than the number of slots, is handled as a whole; records are placed by a hash and a
lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .common import read_documents

#: Virtual slots; each holds 1/4096 of the records, about 1 % of one of 40 shards.
SLOTS = 4096
SHARDS = 40
#: Bytes counted for a record beside its text (ids and lengths in the shard's files).
RECORD_OVERHEAD = 16


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from a hash of its key columns."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, records) of every slot in use."""
    return records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records")
    )


def slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """(version, virtual_slot, shard): where each slot lives so that shards hold near equal bytes.

    ``sizes`` comes from ``slot_sizes``. Slots are placed from largest to smallest, each on
    the shard with the fewest bytes so far. With a ``previous`` map (one version of it), a
    slot stays on its shard while that shard is within its fair share, and the result is the
    next version. An empty ``sizes`` gives an empty map.
    """
    if previous is None:
        known = sizes.withColumns({"old_shard": F.lit(None).cast("int"), "old_version": F.lit(0)})
    else:
        old = previous.select(
            "virtual_slot", F.col("shard").alias("old_shard"), F.col("version").alias("old_version")
        )
        known = sizes.join(old, "virtual_slot", "left")
    slots = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "old_shard")), asc=False).alias("slots"),
        (F.coalesce(F.max("old_version"), F.lit(0)) + 1).cast("int").alias("version"),
        F.ceil(F.sum("bytes") / shards).alias("fair_share"),
    )

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        stays = (slot["old_shard"] < shards) & (
            F.get(loads, slot["old_shard"]) + slot["bytes"] <= F.col("fair_share")
        )
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        shard = F.when(stays, slot["old_shard"]).otherwise(emptiest)
        return F.struct(
            F.transform(
                loads, lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(F.lit(0))
            ).alias("loads"),
            F.concat(
                state["placed"],
                F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))),
            ).alias("placed"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.expr("cast(array() as array<struct<virtual_slot: int, shard: int>>)").alias("placed"),
    )
    placed = slots.select("version", F.inline(F.aggregate("slots", start, place, lambda s: s["placed"])))
    return placed.select("version", "virtual_slot", "shard")


def shard_records(records: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to records that carry ``virtual_slot`` and ``size``.

    ``slot`` is the record's place in its shard, gapless from 0: virtual slots follow each
    other inside a shard, and records are numbered within their virtual slot, so no task ever
    holds a whole shard. Records are ordered by doc_id, then checksum; identical records are
    interchangeable. ``records`` is read twice.
    """
    sizes = checkpointed(slot_sizes(records))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placement = (
        slot_map(sizes, shards)
        .join(sizes, "virtual_slot")
        .withColumn("offset", F.coalesce(F.sum("records").over(before), F.lit(0)))
        .select("virtual_slot", "shard", "offset", F.col("version").alias("map_version"))
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(placement), "virtual_slot")  # at most SLOTS rows
        .withColumn("slot", (F.col("offset") + F.col("place")).cast("long"))
        .drop("offset", "place")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard; shards hold near equal bytes.

    Documents are hashed by id and text, so repeated ids do not pile up in one slot. A NULL
    text counts as empty (16 bytes, checksum 0), a NULL id is hashed like any value, repeated
    rows are placed one by one, and an empty table gives an empty result. Other columns of
    ``docs`` are ignored. ``grown_shard`` is NULL: with the byte balance as the law, another
    shard count gives an edited map rather than a fixed answer per id.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    records = checkpointed(
        docs.select(
            docs["doc_id"],
            (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot(docs["doc_id"], text).alias("virtual_slot"),
        )
    )
    return shard_records(records, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with its shard out of 40 and its place in it."""
    return shard_documents(read_documents(spark, data_dir))

"""Shards: gapless places, near equal bytes, and maps that move little when edited."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logwarden.llm.sharding import document_shards, shard_documents, slot_map

from .corpus import documents


def check_places(rows):
    places = defaultdict(list)
    for row in rows:
        places[row.shard].append(row.slot)
    for slots in places.values():
        assert sorted(slots) == list(range(len(slots)))


def test_documents_are_spread_evenly(spark, data_root):
    rows = document_shards(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()
    check_places(rows)
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    fair = sum(loads.values()) / 40
    largest = max(row.size for row in rows)
    assert max(loads.values()) <= max(fair * 1.02, largest)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "é", (2, "é"), (None, "x"), (None, "x")] + [(7, f"copy {n}") for n in range(200)])
    docs = docs.withColumns({"shard": F.lit("clash"), "size": F.lit("clash")})
    rows = shard_documents(docs, 3).collect()
    check_places(rows)
    assert len(rows) == 206 and {r.shard for r in rows} == {0, 1, 2}
    first = next(r for r in rows if r.doc_id == 0)
    assert (first.size, first.text_crc32) == (16, 0)
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 2} == {(18, zlib.crc32("é".encode()))}
    assert shard_documents(docs.limit(0), 3).count() == 0


def test_growing_moves_few_slots_and_only_to_make_room(spark):
    sizes = spark.range(400).select(
        F.col("id").cast("int").alias("virtual_slot"), (1000 + F.col("id") % 7).alias("bytes"), F.lit(1).alias("records")
    )
    first = slot_map(sizes, 8)
    second = slot_map(sizes, 9, previous=first)
    old = {r.virtual_slot: r for r in first.collect()}
    new = {r.virtual_slot: r for r in second.collect()}
    assert {r.version for r in old.values()} == {1} and {r.version for r in new.values()} == {2}
    moved = [slot for slot in new if new[slot].shard != old[slot].shard]
    assert 400 / 9 * 0.8 <= len(moved) <= 400 / 9 * 1.4
    loads = Counter(r.shard for r in new.values())
    assert len(loads) == 9 and max(loads.values()) - min(loads.values()) <= 2

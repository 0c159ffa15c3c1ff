"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments: each holds some documents' words in order of term, with
every term's positions. Segments are stored as a table and searched independently. To find a
phrase in a segment, its rarest term's positions, moved back by the term's place in the
phrase, are intersected with the moved position lists of its other terms. With ``slop``, a
term may lie that many words from its place (a proximity match).

Benchmark items are the queries. They are sent to the segments in blocks of bounded size, so
a benchmark of any size can be searched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, fresh_dir, table_path
from .arrays import ALPHANUMERIC, LOWER, text_slices, utf8, word_hashes, words
from .common import join_lookup, read_documents

#: Consecutive benchmark words that count as a leak.
WINDOW = 10
#: Benchmark text sent to the segments at once.
BLOCK_BYTES = 8 << 20

_INDEX = pa.schema(
    [
        ("segment", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_words", pa.list_(pa.int32())),
        ("terms", pa.binary()),
        ("term_starts", pa.binary()),
        ("positions", pa.binary()),
    ]
)


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of all texts, and the first word of each text."""
    data, bounds = utf8(texts)
    starts, ends, firsts = words(data, bounds, ALPHANUMERIC)
    return word_hashes(LOWER[data], starts, ends), firsts


def index_documents(docs: DataFrame) -> DataFrame:
    """The positional index of all texts: one row per segment of about 2 MB of text.

    Words are runs of digits, ASCII letters (A-Z as a-z) and characters beyond ASCII. A NULL
    or empty text is a document without words. Write the result before searching it: segment
    names are new in every run.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, firsts = _term_hashes(batch.column("text"))
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            terms, starts = np.unique(hashes[order], return_index=True)
            row = [
                uuid.uuid4().hex,
                batch.column("doc_id").to_pylist(),
                np.diff(firsts),
                terms.tobytes(),
                np.append(starts, len(order)).astype(np.int32).tobytes(),
                order.tobytes(),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for value, field in zip(row, _INDEX, strict=True)], schema=_INDEX
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(
        build,
        "segment string, doc_ids array<long>, n_words array<int>, terms binary, term_starts binary, positions binary",
    )


class Phrases:
    """Windows of benchmark items, ready to be searched in any segment."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        """``items`` are (item_id, text); an item shorter than ``window`` is one window."""
        hashes, firsts = _term_hashes(pa.array([text for _, text in items], pa.string()))
        self.names = np.array([name for name, _ in items], object)
        lengths = np.diff(firsts)
        counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        self.items = np.repeat(np.arange(len(items)), counts)
        starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[:-1][self.items]
        self.lengths = np.minimum(lengths, window)[self.items]
        self.terms, ids = np.unique(hashes, return_inverse=True)
        places = starts[:, None] + np.arange(window)
        #: Terms of each window by place; -1 beyond the end of a short item.
        self.windows = np.where(
            np.arange(window) < self.lengths[:, None], ids[np.minimum(places, len(ids) - 1)] if len(ids) else -1, -1
        )

    def find(self, terms, term_starts, positions, first_words, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of all matches in one segment; none spans two documents."""
        if not len(self.windows) or not len(terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.searchsorted(terms, self.terms)
        known = at < len(terms)
        known[known] = terms[at[known]] == self.terms[known]
        begin = np.where(known, term_starts[at], 0)
        sizes = np.where(known, term_starts[np.minimum(at + 1, len(terms))] - begin, 0)
        used = self.windows >= 0
        counts = np.where(used, sizes[self.windows], len(positions) + 1)
        live = np.flatnonzero(counts.min(1) > 0)
        if not len(live):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Terms of each window from rarest to most frequent; the rarest gives the candidates.
        by_count = np.argsort(counts[live], 1, kind="stable")
        rarest = self.windows[live, by_count[:, 0]]
        window = np.repeat(np.arange(len(live)), sizes[rarest])
        nth = np.arange(len(window)) - np.repeat(np.cumsum(sizes[rarest]) - sizes[rarest], sizes[rarest])
        start = positions[begin[rarest][window] + nth].astype(np.int64) - by_count[window, 0]
        doc = np.searchsorted(first_words, start, "right")
        inside = (start >= 0) & (start + self.lengths[live][window] <= first_words[np.minimum(doc, len(first_words) - 1)])
        window, start = window[inside], start[inside]
        # One sorted list of (term, position) answers every membership test.
        span = np.int64(len(positions) + 1)
        postings = np.repeat(np.arange(len(terms)), np.diff(term_starts)) * span + positions
        for turn in range(1, self.windows.shape[1]):
            place = by_count[window, turn]
            term = self.windows[live[window], place]
            low = at[term] * span + np.maximum(start + place - slop, 0)
            high = at[term] * span + np.minimum(start + place + slop, span - 1)
            next_one = np.searchsorted(postings, low)
            found = (term < 0) | (
                (next_one < len(postings)) & (postings[np.minimum(next_one, len(postings) - 1)] <= high)
            )
            window, start = window[found], start[found]
        return live[window], start


def _search_block(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    """(segment, row, spans, items) of the documents that hold a window of this block."""
    queries = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = queries.value
        for batch in batches:
            for row in batch.to_pylist():
                firsts = np.concatenate([[0], np.cumsum(row["n_words"])])
                window, start = wanted.find(
                    np.frombuffer(row["terms"], np.uint64),
                    np.frombuffer(row["term_starts"], np.int32),
                    np.frombuffer(row["positions"], np.int32),
                    firsts,
                    slop,
                )
                doc = np.searchsorted(firsts, start, "right") - 1
                order = np.lexsort((start, doc))
                doc, start, window = doc[order], start[order], window[order]
                docs, cuts = np.unique(doc, return_index=True)
                for number, part in zip(docs, np.split(np.arange(len(doc)), cuts[1:]), strict=False):
                    ends = start[part] + wanted.lengths[window[part]]
                    reach = np.maximum.accumulate(ends)
                    opens = np.flatnonzero(np.append(True, start[part][1:] > reach[:-1]))
                    closes = np.append(opens[1:], len(part)) - 1
                    base = firsts[number]
                    spans = [
                        {"start": int(s - base), "end": int(e - base)}
                        for s, e in zip(start[part][opens], reach[closes], strict=True)
                    ]
                    names = sorted(set(wanted.names[wanted.items[window[part]]]))
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": row["segment"], "row": int(number), "spans": spans, "items": names}], schema=found
                    )

    found = pa.schema(
        [
            ("segment", pa.string()),
            ("row", pa.int32()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )
    return index.mapInArrow(search, "segment string, row int, spans array<struct<start: int, end: int>>, items array<string>")


def search_index(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """(segment, row, spans, items): where benchmark windows occur in indexed documents.

    ``spans`` are word ranges [start, end), merged per benchmark block; ``items`` are the
    item_ids found, as strings. NULL and empty items match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        hits = _search_block(index, Phrases([(r.item_id or "", r.text) for r in part.collect()], window), slop)
        found = hits if found is None else found.union(hits)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, spans and items.

    ``n_hit`` counts the words covered by any match. Documents without a match, NULL and empty
    texts have n_hit 0 and no items; repeated rows are reported each. The index is written to
    the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "positional_index")
    index_documents(docs).write.parquet(path)
    index = spark.read.parquet(path)
    hits = search_index(index, benchmark, window, slop).groupBy("segment", "row").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    documents = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc"))
    found = documents.join(hits, ["segment", "row"], "left")
    # Spans of different benchmark blocks may overlap; each adds what lies beyond the last.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda seen, span: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["reach"]))).alias("hit"),
            F.greatest(span["end"], seen["reach"]).alias("reach"),
        ),
        lambda seen: seen["hit"],
    )
    return found.select(
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.n_words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window; all copies of an id go together."""
    leaking = find_leaks(docs, benchmark).filter("n_hit > 0").select("doc_id").distinct()
    leaking = checkpointed(leaking.withColumnRenamed("doc_id", "leaking_id"))
    return join_lookup(docs, leaking, docs["doc_id"] == leaking["leaking_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document of the corpus."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_leaks(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

"""Finding the stretches of a corpus that may occur more than once.

A window of ``length`` units (words or bytes) is anchored at one of the shorter runs inside it,
the one with the lowest hash. Equal windows have equal anchors, so only windows whose anchor
occurs again, in another text or twice in the same one, can be repeated. Consecutive windows
mostly share an anchor: one short stretch of text stands for all of them, and stretches with the
same anchor can be compared in one place.

An anchor that very many documents have, such as a common phrase, would bring too many different
stretches to one place. Its windows go by their own hashes instead, each once for every batch of
texts, so that only equal windows meet.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import checkpointed, fresh_dir
from .arrays import BYTE_VALUES, NOT_SPACE, mixed, rolling_hashes, text_slices, utf8, word_hashes, words
from .common import join_lookup

#: Documents that may share an anchor before its windows are compared by their own hashes.
CROWD = 20_000


@dataclass(frozen=True)
class Window:
    """What is compared: ``length`` consecutive words or bytes, anchored at ``run`` of them.

    ``within`` says that an earlier place in the same document counts as well.
    """

    unit: str
    length: int
    run: int
    within: bool

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(values, starts, ends, firsts, data): hashed units, their bytes, each text's first."""
        data, bounds = utf8(texts)
        if self.unit == "byte":
            at = np.arange(len(data) + 1)
            return BYTE_VALUES[data], at[:-1], at[1:], bounds, data
        starts, ends, firsts = words(data, bounds, NOT_SPACE)
        return word_hashes(data, starts, ends), starts, ends, firsts, data


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :])


class Anchors:
    """The anchor of every window of some texts (hashed units, and each text's first unit)."""

    def __init__(self, values: np.ndarray, firsts: np.ndarray, window: Window):
        spread = window.length - window.run + 1
        runs = rolling_hashes(values, window.run)
        self.firsts, self.runs, self.spread = firsts, runs, spread
        self.lowest = _sliding_minimum(runs, spread) if len(runs) >= spread else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        self.text = owner[: len(self.lowest)]
        self.whole = np.arange(len(self.lowest)) + window.length <= firsts[self.text + 1]
        self.owner = owner

    def used(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, anchor, again): each text's anchors, and whether they are at several places."""
        if not self.whole.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        # A run is an anchor if it is the lowest of any window over it. No window over a run has
        # a higher minimum, so the highest of those minima decides.
        padded = np.full(len(self.lowest) + 2 * (self.spread - 1), np.uint64(2**64 - 1))
        padded[self.spread - 1 : self.spread - 1 + len(self.lowest)] = ~np.where(self.whole, self.lowest, np.uint64(0))
        at = np.flatnonzero(~_sliding_minimum(padded, self.spread) == self.runs)
        text, anchor = self.owner[at], self.runs[at].view(np.int64)
        order = np.lexsort((anchor, text))
        text, anchor = text[order], anchor[order]
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
        return text[first], anchor[first], np.diff(np.append(first, len(anchor))) > 1

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, anchor, start, count): runs of ``count`` windows with the same anchor."""
        change = np.ones(len(self.lowest), bool)
        for of in (self.lowest, self.text, self.whole):
            change[1:] &= of[1:] == of[:-1]
        change[1:] = ~change[1:]
        start = np.flatnonzero(change)
        count = np.diff(np.append(start, len(self.lowest)))
        kept = self.whole[start]
        start, count = start[kept], count[kept]
        return self.text[start], self.lowest[start].view(np.int64), start, count


_LOWEST_ID = -(2**63)


def keyed_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, node, text_key, text): ``node`` orders documents, NULL ids first."""
    text = F.coalesce("text", F.lit(""))
    node = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), node.alias("node"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def later_copies(keyed: DataFrame) -> DataFrame:
    """(node, copied): text_keys of a document whose whole text is also in an earlier one."""
    digests = keyed.select("node", "text_key", F.md5("text").alias("digest"))
    first = digests.groupBy(F.col("digest").alias("shared")).agg(F.min("node").alias("first"), F.max("node").alias("last"))
    later = join_lookup(digests, checkpointed(first.filter("first != last")), F.col("digest") == F.col("shared"))
    return later.filter("node != first").groupBy("node").agg(F.collect_set("text_key").alias("copied"))


def stored_by_node(rows: DataFrame, buckets: int, job: str) -> DataFrame:
    """``rows`` written to the shared checkpoint folder in buckets of ``node``.

    Joins on ``node`` then read them where they are, without another shuffle of the texts.
    ``rows`` should be partitioned like that already, or every task writes to every bucket.
    """
    spark = rows.sparkSession
    name = f"{job}_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(buckets, "node").option("compression", "zstd")
    writer.option("path", fresh_dir(spark, job)).saveAsTable(name)
    stored = spark.table(name)
    # The table is external: its name leaves the catalog, its files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def repeated_anchors(texts: DataFrame, window: Window) -> DataFrame:
    """(node, anchors): anchors of a document that are at more than one place in ``texts``.

    Anchors that repeat inside a batch of texts are known at once, and each batch sends an
    anchor only once to be compared with other batches. However many documents share a passage,
    its anchors come together in as many rows as there are batches.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, _, _, firsts, _ = window.units(batch.column("text"))
            text, anchor, again = Anchors(values, firsts, window).used()
            order = np.argsort(anchor, kind="stable")
            text, anchor, again = text[order], anchor[order], again[order]
            node = batch.column("node").to_numpy()[text]
            opens = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
            sizes = np.diff(np.append(opens, len(anchor)))
            known = np.repeat((sizes > 1) | again[opens], sizes)
            yield _anchor_rows(
                np.append(anchor[opens], anchor[known]),
                np.append(node[opens], node[known]),
                np.arange(len(opens) + known.sum()) >= len(opens),
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the one after it.
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            anchor, node, known = (np.append(*both) for both in zip(held, columns, strict=True))
            equal = anchor[1:] == anchor[:-1]
            known[1:] |= equal
            known[:-1] |= equal
            held = anchor[-1:], node[-1:], known[-1:]
            sure = np.flatnonzero(known[:-1])
            yield _anchor_rows(anchor[sure], node[sure], known[sure])
        yield _anchor_rows(*(column[held[2]] for column in held))

    place = F.when(F.col("known"), F.xxhash64("anchor", "node")).otherwise(F.col("anchor"))
    return (
        texts.select("node", "text")
        .mapInArrow(mark, _ANCHORS)
        .repartition(place)
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, _ANCHORS)
        .groupBy("node")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


_ANCHORS = "anchor long, node long, known boolean"


def _anchor_rows(anchor: np.ndarray, node: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(node), pa.array(known)], names=["anchor", "node", "known"])


def _wanted_stretches(batch: pa.RecordBatch, units: tuple, window: Window) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, anchor, start, count) of the stretches whose anchor is among their row's ``anchors``."""
    text, anchor, start, count = Anchors(units[0], units[3], window).stretches()
    wanted = batch.column("anchors")
    owner = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy())
    # Pairs of text and anchor, told apart by mixing both.
    pairs = mixed(wanted.flatten().to_numpy().view(np.uint64)) ^ owner.astype(np.uint64)
    kept = np.flatnonzero(np.isin(mixed(anchor.view(np.uint64)) ^ text.astype(np.uint64), pairs))
    return text[kept], anchor[kept], start[kept], count[kept]


def _comes_later(places: np.ndarray, within: bool) -> np.ndarray:
    """Which of some places (two hashes of a window, node, start), in order, have an earlier equal window."""
    if not len(places):
        return np.zeros(0, bool)
    opens = np.flatnonzero(np.append(True, (places[1:, :2] != places[:-1, :2]).any(1)))
    first = np.repeat(opens, np.diff(np.append(opens, len(places))))
    return (places[:, 2 : 4 if within else 3] != places[first, 2 : 4 if within else 3]).any(1)


_WINDOWS = "hash long, check long, node long, start long, text_key long, end long, sure boolean"


def crowded_repeats(texts: DataFrame, window: Window) -> DataFrame:
    """SPANS of the windows at crowded ``anchors`` that occur earlier.

    ``texts`` has (node, text_key, text, anchors). Windows that come earlier in the same batch of
    texts are settled there. Only the earliest ones of each batch are shuffled, by two hashes of
    the whole window, and are read in order without being gathered.
    """
    names = [part.split()[0] for part in _WINDOWS.split(", ")]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            units = window.units(batch.column("text"))
            values, firsts = units[0], units[3]
            text, _, start, count = _wanted_stretches(batch, units, window)
            if not len(text):
                continue
            text = np.repeat(text, count)
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(len(text))
            hashes = [rolling_hashes(of, window.length)[at].view(np.int64) for of in (values, mixed(values + np.uint64(1)))]
            node, key = (batch.column(name).to_numpy() for name in ("node", "text_key"))
            places = np.stack([*hashes, node[text], at - firsts[text]], 1)
            order = np.lexsort(places.T[::-1])
            later = np.zeros(len(places), bool)
            later[order] = _comes_later(places[order], window.within)
            # Windows settled here that start one after the other are one span.
            sure = np.flatnonzero(later)
            sure = sure[np.argsort(at[sure], kind="stable")]
            cuts = np.append(True, (np.diff(at[sure]) != 1) | (np.diff(text[sure]) != 0))[: len(sure)]
            low, high = sure[cuts], sure[np.append(cuts[1:], True)[: len(sure)]]
            rows = np.append(low, np.flatnonzero(~later))
            ends = places[np.append(high, np.flatnonzero(~later)), 3] + window.length
            columns = [*places[rows].T, key[text[rows]], ends, np.arange(len(rows)) < len(low)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The earliest place of the last window is compared with the next batch too.
        head = np.zeros((0, 4), np.int64)
        for batch in batches:
            places = np.stack([batch.column(name).to_numpy() for name in names[:4]], 1)
            # Settled spans stand apart: their windows' earliest places are other rows.
            unsettled = ~batch.column("sure").to_numpy(zero_copy_only=False)
            later = ~unsettled
            every = np.concatenate([head, places[unsettled]])
            later[unsettled] = _comes_later(every, window.within)[len(head) :]
            if len(every):
                head = every[(every[:, :2] == every[-1, :2]).all(1)][:1]
            yield batch.filter(pa.array(later)).select(["node", "text_key", "start", "end"])

    return (
        texts.mapInArrow(settle, _WINDOWS)
        .repartition(F.when(F.col("sure"), F.xxhash64("node")).otherwise(F.col("hash")))
        .sortWithinPartitions("hash", "check", "node", "start")
        .mapInArrow(compare, SPANS)
    )


Finish = Callable[[str, np.ndarray], tuple]
FindRepeats = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_STRETCHES = "anchor long, node long, text_key long, start long, count long, piece binary"
#: What ``FindRepeats`` gives back: removed units [start, end) of a document.
SPANS = "node long, text_key long, start long, end long"


def _split_by_crowd(anchors: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(node, anchors) twice: with the anchors of at most CROWD documents, and with the others.

    The second is None where no anchor has more.
    """
    each = anchors.select("node", F.explode("anchors").alias("anchor"))
    counts = each.groupBy(F.col("anchor").alias("common")).count()
    common = checkpointed(counts.filter(F.col("count") > CROWD).select("common"))
    if common.isEmpty():
        return anchors, None
    each = join_lookup(each, common, F.col("anchor") == F.col("common"), "left")
    few, many = (each.filter(where).groupBy("node").agg(F.collect_list("anchor").alias("anchors")) for where in ("common is null", "common is not null"))
    return few, many


def remove_repeats(docs: DataFrame, window: Window, find: FindRepeats, finish: Finish, columns: str) -> DataFrame:
    """Documents without the units covered by windows that occur earlier.

    ``find`` gets the stretches that may repeat (_STRETCHES), all with the same anchor together
    and in order of document and place, and returns SPANS. ``finish`` turns a text and its
    removed spans, sorted and apart, into the result ``columns`` that follow doc_id. Copies of an
    earlier text are removed as a whole and not searched.
    """
    keyed = keyed_documents(docs)
    copy = F.coalesce(F.array_contains("copied", F.col("text_key")), F.lit(False))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = keyed.repartition(buckets, "node").join(later_copies(keyed), "node", "left")
    texts = stored_by_node(marked.select("doc_id", "node", "text_key", "text", copy.alias("copy")), buckets, "repeat_texts")
    names = ["doc_id", *[part.split()[0] for part in columns.split(", ")]]
    result_type = f"doc_id long, {columns}"
    result_schema = to_arrow_schema(StructType.fromDDL(result_type))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            units = window.units(batch.column("text"))
            _, begins, ends, firsts, data = units
            text, anchor, start, count = _wanted_stretches(batch, units, window)
            raw = data.tobytes()
            lows, highs = begins[start], ends[start + count + window.length - 2]
            pieces = [raw[low:high] for low, high in zip(lows.tolist(), highs.tolist(), strict=True)]
            rows = pa.array(text, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor, pa.int64()),
                    *[batch.column(name).take(rows) for name in ("node", "text_key")],
                    pa.array(start - firsts[text], pa.int64()),
                    pa.array(count, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                names=["anchor", "node", "text_key", "start", "count", "piece"],
            )

    searched = texts.filter("not copy")
    anchors, crowded = _split_by_crowd(stored_by_node(repeated_anchors(searched, window), buckets, "repeat_anchors"))
    spans = (
        searched.join(anchors, "node")
        .select("node", "text_key", "text", "anchors")
        .mapInArrow(cut, _STRETCHES)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "node", "start", "text_key")
        .mapInArrow(find, SPANS)
    )
    if crowded is not None:
        common = searched.join(crowded, "node").select("node", "text_key", "text", "anchors")
        spans = spans.unionByName(crowded_repeats(common, window))
    spans = spans.groupBy("node").agg(*[F.collect_list(name).alias(f"{name}s") for name in ("text_key", "start", "end")])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for row in batch.to_pylist():
                removed = np.array([row["text_keys"] or [], row["starts"] or [], row["ends"] or []], np.int64).T
                removed = merged(removed[removed[:, 0] == row["text_key"], 1:])
                if row["copy"]:
                    removed = np.array([[0, np.iinfo(np.int64).max]])
                rows.append(dict(zip(names, (row["doc_id"], *finish(row["text"], removed)), strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema=result_schema)

    return texts.join(spans, "node", "left").drop("node").mapInArrow(remove, result_type)


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans [start, end) as rows, sorted, with overlapping and touching ones joined."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.stack([spans[opens, 0], reach[np.append(opens[1:], len(spans)) - 1]], 1)


def anchor_groups(batches: Iterator[pa.RecordBatch], most: int = 20_000) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Stretches in batches of about ``most`` rows, cut between anchors where that is possible.

    The flag says that the batch goes on with the last anchor of the one before it.
    """
    waiting: pa.RecordBatch | None = None
    goes_on = False
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting = batch if waiting is None else pa.concat_batches([waiting, batch])
        while waiting.num_rows > most:
            anchor = waiting.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[most]))
            whole = cut > 0
            cut = cut or most
            yield waiting.slice(0, cut), goes_on
            goes_on = not whole
            waiting = waiting.slice(cut)
    if waiting is not None and waiting.num_rows:
        yield waiting, goes_on

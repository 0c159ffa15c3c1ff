"""Similarity join of documents on their word n-grams, by MinHash banding.

Every document is a set of hashed n-grams. MinHash values are grouped into bands whose number
and width are chosen for a target recall; documents that agree on a whole band may be similar.
Candidates that share bands, directly or through others, form a group. Inside a group every
pair is verified on the full n-gram sets.

Documents with equal sets are one text class and are compared once. Large groups are cut into
blocks, and each pair of blocks is a task of bounded size. A task returns counts and a spanning
forest of its links, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_labels, group_links
from ..session import checkpointed, fresh_dir
from .arrays import ALPHANUMERIC, LOWER, mixed, stretch_hashes, text_slices, utf8, word_hashes, words
from .common import join_lookup, read_documents, sorted_groups

NGRAM = 5
SIMILARITY = 0.8
#: Chance that a pair at exactly the wanted similarity becomes a candidate.
RECALL = 0.9999
#: MinHash values per document at most.
MAX_HASHES = 150
#: Text classes compared with as many others in one task.
BLOCK = 256


def choose_bands(similarity: float, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the widest bands that reach the recall with at most ``most`` hashes."""
    best = None
    for rows in range(1, most + 1):
        agree = similarity**rows
        if agree < 1 / most / 100:
            break
        bands = 1 if agree == 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows <= most:
            best = bands, rows
    if best is None:
        raise ValueError(f"recall {recall} at similarity {similarity} needs more than {most} hashes")
    return best


def ngram_sets(texts: pa.Array, size: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of all texts, sorted within each, and where each text's start.

    Words are runs of digits, letters (A-Z as a-z) and characters beyond ASCII. A text of fewer
    words than ``size`` is one n-gram; one without words has none.
    """
    data, bounds = utf8(texts)
    starts, ends, firsts = words(data, bounds, ALPHANUMERIC)
    hashes = word_hashes(LOWER[data], starts, ends)
    lengths = np.diff(firsts)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), counts)
    begins = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[:-1][text]
    grams = stretch_hashes(hashes, begins, np.minimum(begins + size, firsts[1:][text]))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _set_keys(grams: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """128-bit digests of the non-empty sets that begin at ``starts``."""
    sums = np.add.reduceat(mixed(grams + np.uint64(1)), starts)
    flips = np.bitwise_xor.reduceat(mixed(grams + np.uint64(2)), starts)
    return [row.tobytes() for row in np.stack([sums, flips], 1)]


def sign_documents(docs: DataFrame, similarity: float = SIMILARITY, size: int = NGRAM) -> DataFrame:
    """(doc_id, text_key, set_key, bands): digests of each text and its n-gram set, and its band hashes.

    The set's digest and the bands are NULL for texts without words.
    """
    bands, rows = choose_bands(similarity)
    rng = np.random.default_rng(11)
    flips, factors = rng.integers(0, 2**32, (2, bands * rows), dtype=np.uint32)
    factors |= np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, cuts = ngram_sets(batch.column("text"), size)
            full = np.flatnonzero(np.diff(cuts))
            keys = np.full(batch.num_rows, None, object)
            hashed = np.full(batch.num_rows, None, object)
            if len(full):
                starts = cuts[full]
                keys[full] = _set_keys(grams, starts)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                lowest = np.stack(
                    [np.minimum.reduceat((short ^ flip) * factor, starts) for flip, factor in zip(flips, factors, strict=True)], 1
                ).astype(np.uint64)
                value = np.zeros((len(full), bands), np.uint64)
                for row in range(rows):
                    value = mixed(value + lowest[:, row::rows] + np.uint64(row + 1))
                value = mixed(value + np.arange(bands, dtype=np.uint64)).view(np.int64)
                for at, line in zip(full, value, strict=True):
                    hashed[at] = line
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(name) for name in ("doc_id", "text_key")],
                    pa.array(keys, pa.binary()),
                    pa.array(hashed, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "set_key", "bands"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return columns.mapInArrow(sign, "doc_id long, text_key long, set_key binary, bands array<long>")


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets reach the similarity, as a square matrix.

    Common n-grams are counted by multiplying 0/1 matrices over the n-grams that at least two
    sets have, some thousand at a time.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    owner, gram = owner[shared], gram[shared]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    rank = np.cumsum(np.append(0, np.diff(gram) > 0)) if len(gram) else gram
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for low in range(0, int(rank[-1]) + 1 if len(rank) else 0, width):
        part = slice(*np.searchsorted(rank, [low, low + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[part], rank[part] - low] = 1
        common += present @ present.T
    found = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(found, False)
    return found


def smallest_reachable(links: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every node, the smallest label among those it is connected to."""
    while True:
        lower = np.minimum(labels, np.where(links, labels, labels.max(initial=0)).min(1, initial=labels.max(initial=0)))
        if (lower == labels).all():
            return labels
        labels = lower


def _verify(candidates: DataFrame, docs: DataFrame, similarity: float, size: int) -> DataFrame:
    """(node, label, links) from candidate groups: partial link counts and spanning edges.

    ``candidates`` has (node, leader, set_key, group, blocks): the number of a text class, its
    smallest doc_id, its set, its group and the number of blocks the group is cut into.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, cuts = ngram_sets(batch.column("text"), size)
            full = np.flatnonzero(np.diff(cuts))
            keys = _set_keys(grams, cuts[full]) if len(full) else []
            wanted = batch.column("set_key").to_pylist()
            # Rows that repeat an id with another text are not the class's representative.
            keep = [at for at, key in zip(full, keys, strict=True) if wanted[at] == key]
            columns = [batch.column(name).take(pa.array(keep, pa.int64())) for name in ("node", "group", "blocks")]
            sets = pa.array([grams[cuts[at] : cuts[at + 1]].tobytes() for at in keep], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, sets], names=["node", "group", "blocks", "grams"])

    texts = docs.select(F.col("doc_id").cast("long").alias("leader"), "text")
    sets = candidates.join(texts, "leader").mapInArrow(fetch, "node long, group long, blocks int, grams binary")
    # A class goes to one task for every block of its group, its own included.
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    tasks = sets.withColumn("own", own).select(
        "node", "grams", "group", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    tasks = tasks.select(
        "group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "node", "grams"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for group in sorted_groups(batches, ["group", "one", "two"]):
            nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
            grams = group["grams"].take(pa.array(first)).to_pylist()
            links = linked([np.frombuffer(g, np.uint64) for g in grams], similarity)
            # Pairs inside one block are counted by the block's own task.
            block = group["own"].to_numpy()[first]
            if block.min() != block.max():
                links &= block[:, None] != block
            elif group["one"][0] != group["two"][0]:
                continue
            counts = links.sum(1)
            labels = smallest_reachable(links, nodes)
            out += [(int(n), int(label), int(c)) for n, label, c in zip(nodes, labels, counts, strict=True) if c]
            if len(out) > 10_000:
                yield from packed(out)
                out = []
        yield from packed(out)

    def packed(rows: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["node", "label", "links"])

    return (
        tasks.repartition("group", "one", "two")
        .sortWithinPartitions("group", "one", "two")
        .mapInArrow(compare, "node long, label long, links long")
    )


def _classified(docs: DataFrame, similarity: float, size: int) -> DataFrame:
    """(doc_id, text_key, first, n_links) for every row of ``docs``.

    ``first`` has the smallest (doc_id, text_key) among the texts connected by links. It is NULL
    for texts without words and where no connected text has a doc_id.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "ngram_signatures")
    sign_documents(docs, similarity, size).write.parquet(path)
    signed = spark.read.parquet(path)
    # Texts that share a doc_id can be of different classes, so classes are numbered by their sets.
    member = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(F.min(member).alias("first"))
    classes = classes.select("set_key", "first", F.col("first.doc_id").alias("leader"), F.xxhash64("set_key").alias("node"))
    # One member of each class goes to the bands.
    leaders = signed.join(classes.select("set_key", "node", F.col("leader").alias("doc_id")), ["set_key", "doc_id"])
    buckets = leaders.select("node", F.explode("bands").alias("group"))
    groups = component_labels(group_links(buckets)).select("node", F.col("component").alias("group"))
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    candidates = groups.join(blocks, "group").join(classes.drop("first"), "node")
    verified_path = fresh_dir(spark, "ngram_links")
    _verify(candidates, docs, similarity, size).write.parquet(verified_path)
    verified = spark.read.parquet(verified_path)
    links = verified.groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = component_labels(verified.select(F.col("node").alias("a"), F.col("label").alias("b")))
    firsts = joined.join(classes, "node").groupBy("component").agg(F.min("first").alias("joined_first"))
    firsts = checkpointed(firsts.withColumnRenamed("component", "joined_component"))
    joined = join_lookup(joined, firsts, F.col("component") == F.col("joined_component")).select("node", "joined_first")
    found = classes.join(links, "node", "left").join(joined, "node", "left")
    found = found.select("set_key", F.coalesce("joined_first", "first").alias("first"), "n_links")
    return signed.select("doc_id", "text_key", "set_key").join(found, "set_key", "left").select(
        "doc_id", "text_key", "first", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, size: int = NGRAM) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs``.

    ``class_id`` is the smallest doc_id among the documents connected by links, and ``n_links``
    the number of other texts whose n-gram sets have at least the given Jaccard similarity.
    Copies (equal sets) share both; they are one text. Different texts with the same doc_id are
    compared like any others. Documents without words, NULL ones included, are their own class
    without links. A row without doc_id joins the class of its copies; without copies it has no
    links and a NULL class. An empty table stays empty.
    """
    return _classified(docs, similarity, size).select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"), "n_links"
    )


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Of several texts with that id in the group, one stays; texts outside the group stay whatever
    their id. Repeated rows (same doc_id and text) are copies too. Rows without doc_id stay, one
    of each text.
    """
    dropped = _classified(docs, similarity, NGRAM).filter("doc_id != first.doc_id or text_key != first.text_key")
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_text")).distinct()
    same = (docs["doc_id"] == F.col("dropped_id")) & (F.xxhash64(docs["text"]) == F.col("dropped_text"))
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document of the corpus and its number of similar texts."""
    return join_similar(read_documents(spark, data_dir))

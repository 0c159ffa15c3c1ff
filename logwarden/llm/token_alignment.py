"""Aligning the tokens of two tokenizers, with corpus-wide counts of every linked pair.

Both tokenizers cut the same bytes. Where tokens of both end at one place, a group closes; tokens
of one group are linked. An inverted index tells in which documents each pair of token ids is
linked: documents are numbered inside blocks, and a pair has one compressed bitmap per block. The
bitmaps of a block's batches are merged, and counting their bits counts documents. Further
bitmaps, the planes, hold the binary digits of how often a document links the pair again. With
the corpus-wide counts known, the same postings carry each pair's score back to its documents.

A pair has one posting per block and plane however many documents link it, so frequent pairs are
shuffled compressed and no key holds a large share of the rows.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import fresh_dir
from .arrays import text_slices
from .common import read_documents
from .token_counts import PIECES, VOCABULARY, byte_characters

PIECE_MODEL = "piece_bpe_32k.model"
#: Documents of a block are numbered with 16 bits.
BLOCK_DOCUMENTS = 1 << 16
#: Pairs of a document and a token pair after which a block is closed, to bound its memory.
BLOCK_ENTRIES = 3_000_000
#: Segments kept per Python worker.
CACHED_SEGMENTS = 300_000

_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
#: Rows of documents have ``position``, rows of postings ``a`` and ``b``.
_INDEX = f"block long, position int, {_COUNTS}, a int, b int, plane int, documents long, bitmap binary"
_SCORES = "block long, position int, n_best long, count_sum long"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


#: A text is cut where a space follows something else: no token of either side spans that place.
_SEGMENTS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+").findall


def _sums(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's values."""
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(sorted_keys)])
    return sorted_keys[first], np.add.reduceat(values, first) if len(first) else values[:0]


class Segments:
    """Text segments with their aligned tokens, numbered in the order in which they are met."""

    def __init__(self, vocabulary: str, piece_model: bytes):
        """``vocabulary`` is the JSON file of A, whose merges make ids in ascending order."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        spec = json.loads(vocabulary)
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = list(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b)]
        #: How an id is written before another one, at the end of A's side and of B's side.
        self.size = max(map(len, self.lengths))
        self.texts_of_ids = [f"{i}{after}" for after in ",|;" for i in range(self.size)]
        spans = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.split = (lambda text: [text]) if spans else _SEGMENTS
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.written: list[str] = []
        #: Per segment: tokens of A and B, groups and links; no tokens if they do not spell it.
        self.counts = np.zeros((0, 4), np.int64)
        #: Linked pairs (a * ids of B + b) and their links; ``bounds`` says where each segment's begin.
        self.pairs, self.links, self.bounds = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def look_up(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of every text's segments."""
        if len(self.numbers) > CACHED_SEGMENTS:
            self.clear()
        found = [self.split(" " + text) if text else [] for text in texts]
        missing = set().union(*found).difference(self.numbers)
        # White space at the end of a text would join that of a segment after it.
        ended = {segment for segment in missing if segment[-1].isspace()}
        for together in (list(missing - ended), *([segment] for segment in ended)):
            if together:
                self._learn(together)
        return [list(map(self.numbers.__getitem__, segments)) for segments in found]

    def _learn(self, segments: list[str]) -> None:
        """Encode and align new segments, all in one text."""
        text = "".join(segments)
        # B puts a space before what it is given, so it gets the text without its first one.
        ids = [np.array(self.a.encode_ordinary(text), np.int64), np.array(self.b.encode(text[1:]), np.int64)]
        spelled = [b"".join(map(table.__getitem__, i.tolist())) for table, i in zip((self.bytes_a, self.bytes_b), ids, strict=True)]
        if not spelled[0] == spelled[1] == text.encode():
            if len(segments) > 1:
                self._learn(segments[::2])
                self._learn(segments[1::2])
                return
            ids = [i[:0] for i in ids]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids, strict=True)]
        marks = np.zeros((2, len(spelled[0]) + 1), bool)
        for mark, end in zip(marks, ends, strict=True):
            mark[end] = True
        closes = [(marks[0] & marks[1])[end] for end in ends]
        group = [np.cumsum(close) - close for close in closes]
        groups = int(closes[0].sum())
        sizes = [np.bincount(of, minlength=groups) for of in group]
        segment_ends = np.cumsum([len(segment.encode()) for segment in segments])
        owner = np.searchsorted(segment_ends, ends[0][closes[0]])
        counts = [np.bincount(owner, of, len(segments)).astype(np.int64) for of in (*sizes, np.ones(groups), sizes[0] * sizes[1])]

        line = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        before = [np.append(0, np.cumsum(size)) for size in sizes]
        line[np.arange(len(ids[0])) + before[1][group[0]]] = ids[0] + self.size * closes[0]
        line[np.arange(len(ids[1])) + before[0][group[1] + 1]] = ids[1] + 2 * self.size * closes[1]
        parts = list(map(self.texts_of_ids.__getitem__, line.tolist()))
        bounds = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
        self.written += ["".join(parts[i:j]) for i, j in itertools.pairwise(bounds)]

        pairs, links, owners = self._pairs(ids, group, groups, owner)
        self.numbers.update(zip(segments, itertools.count(len(self.numbers))))
        self.counts = np.append(self.counts, np.stack(counts, 1), 0)
        self.bounds = np.append(self.bounds, len(self.pairs) + np.searchsorted(owners, np.arange(len(segments)), "right"))
        self.pairs, self.links = np.append(self.pairs, pairs), np.append(self.links, links)

    def _pairs(self, ids: list[np.ndarray], group: list[np.ndarray], groups: int, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pair, links, segment): what is linked in every segment, in their order.

        Ids that come again in a group are counted first, so long groups of few ids stay small.
        """
        sides = [_sums(np.sort(of << 32 | i), np.ones(len(i), np.int64)) for i, of in zip(ids, group, strict=True)]
        bounds = [np.searchsorted(keys >> 32, np.arange(groups + 1)) for keys, _ in sides]
        width = np.diff(bounds[1])
        ends = np.cumsum(np.diff(bounds[0]) * width)
        of = np.repeat(np.arange(groups), np.diff(ends, prepend=0))
        row, column = np.divmod(np.arange(len(of)) - np.append(0, ends)[of], width[of])
        (left, times), (right, others) = sides
        row, column = row + bounds[0][of], column + bounds[1][of]
        pair = (left[row] & 0xFFFFFFFF) * len(self.bytes_b) + (right[column] & 0xFFFFFFFF)
        order = np.lexsort((pair, owner[of]))
        pair, segment, links = pair[order], owner[of][order], (times[row] * others[column])[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (segment[1:] != segment[:-1]))[: len(pair)])
        return pair[first], np.add.reduceat(links, first) if len(first) else links, segment[first]


@lru_cache(maxsize=1)
def _segments(vocabulary: str, piece_model: bytes) -> Segments:
    """One set of segments per Python worker, kept from task to task."""
    return Segments(vocabulary, piece_model)


class Slice:
    """The aligned tokens of some texts: counts, digested groups and links of token pairs."""

    def __init__(self, segments: Segments, texts: list[str | None]):
        found = segments.look_up(texts)
        for row, numbers in enumerate(found):
            if numbers and not segments.counts[numbers, 0].all():
                found[row] = []
        sizes = list(map(len, found))
        text = np.repeat(np.arange(len(found)), sizes)
        number = np.fromiter(itertools.chain.from_iterable(found), np.int64, len(text))
        #: Per text: tokens of A and B, groups and links.
        self.counts = np.diff(np.append(np.zeros((1, 4), np.int64), np.cumsum(segments.counts[number], 0), 0)[np.append(0, np.cumsum(sizes))], axis=0)
        written = segments.written
        self.groups = [hashlib.sha256("".join(map(written.__getitem__, numbers))[:-1].encode()).hexdigest() if numbers else "" for numbers in found]
        keys, times = _sums(np.sort(number << 16 | text), np.ones(len(text), np.int64))
        first, last = segments.bounds[keys >> 16], segments.bounds[(keys >> 16) + 1]
        ends = np.cumsum(last - first)
        row = np.repeat(np.arange(len(keys)), last - first)
        listed = np.arange(len(row)) - (ends - last)[row]
        #: Pair of token ids << 16 | text, and its links; a key may come again.
        self.keys = segments.pairs[listed] << 16 | (keys & 0xFFFF)[row]
        self.links = segments.links[listed] * times[row]


class Block:
    """The inverted index of one block of documents."""

    def __init__(self, number: int, width: int):
        self.number, self.width, self.documents = number, width, 0
        self.keys, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, part: Slice, texts: int) -> None:
        keys, links = np.append(self.keys, part.keys + self.documents), np.append(self.links, part.links)
        order = np.argsort(keys, kind="stable")
        self.keys, self.links = _sums(keys[order], links[order])
        self.documents += texts

    def postings(self) -> Iterator[pa.RecordBatch]:
        """One row per token pair and plane; plane 0 holds all documents that link the pair.

        Plane k > 0 holds those whose number of further links has the binary digit 2**(k-1).
        """
        further = self.links - 1
        for plane in range(int(further.max(initial=0)).bit_length() + 1):
            keys = self.keys if plane == 0 else self.keys[(further >> (plane - 1)) & 1 == 1]
            pair, position = keys >> 16, (keys & 0xFFFF).astype("<u2")
            first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
            counts = np.diff(np.append(first, len(pair)))
            raw = position.tobytes()
            bitmaps = [raw[2 * at : 2 * (at + n)] for at, n in zip(first.tolist(), counts.tolist(), strict=True)]
            for row in np.flatnonzero(2 * counts > self.documents // 8 + 1):
                bits = np.zeros(self.documents, bool)
                bits[position[first[row] : first[row] + counts[row]]] = True
                bitmaps[row] = np.packbits(bits).tobytes()
            a, b = np.divmod(pair[first], self.width)
            yield _index_rows(
                len(first), block=np.full(len(first), self.number), a=a, b=b, plane=np.full(len(first), plane), documents=counts, bitmap=bitmaps
            )


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _index_rows(size: int, **columns) -> pa.RecordBatch:
    schema = _arrow_schema(_INDEX)
    arrays = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def index_alignments(docs: DataFrame, vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """The inverted index of ``docs``, written to the shared checkpoint folder.

    It holds a row per document (block, position, doc_id, token, group and link counts, digested
    groups) and a row per block, pair of token ids and plane (see ``Block.postings``). Every row
    of ``docs`` is a document of its own, repeated rows and rows without doc_id too. NULL and
    empty texts, and texts that the tokens do not spell exactly, have no tokens and no postings.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as vocabulary, open(piece_model_path, "rb") as model:
        files = spark.sparkContext.broadcast((vocabulary.read(), model.read()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _segments(*files.value)
        # Block numbers are unique among the tasks of this one write.
        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        block = Block(next(numbers), len(segments.bytes_b))
        for batch in text_slices(batches):
            if block.documents + batch.num_rows > BLOCK_DOCUMENTS or len(block.keys) > BLOCK_ENTRIES:
                yield from block.postings()
                block = Block(next(numbers), block.width)
            part = Slice(segments, batch.column("text").to_pylist())
            counts = dict(zip(("n_a", "n_b", "n_groups", "n_links"), part.counts.T, strict=True))
            position = np.arange(batch.num_rows) + block.documents
            yield _index_rows(
                batch.num_rows, block=np.full(batch.num_rows, block.number), position=position,
                doc_id=batch.column("doc_id"), groups=part.groups, **counts,
            )
            block.add(part, batch.num_rows)
        yield from block.postings()

    path = fresh_dir(spark, "token_alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, _INDEX).write.parquet(path)
    return spark.read.parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links): how many documents link a pair of token ids, and how often."""
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    return (
        index.filter("a IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("documents"), F.sum(weight * F.col("documents")).alias("links"))
    )


def link_scores(index: DataFrame) -> DataFrame:
    """(block, position, n_best, count_sum) of every document with links.

    ``count_sum`` adds up the document counts of all its links' pairs. ``n_best`` counts links
    whose pair has the highest count among the pairs of its A id, ties included.
    """
    # An A id has at most as many pairs as B has ids.
    highest = F.max("documents").over(Window.partitionBy("a"))
    counts = pair_counts(index).select("a", "b", F.col("documents").alias("score"), (F.col("documents") == highest).alias("best"))
    postings = index.filter("a IS NOT NULL").select("block", "a", "b", "plane", "documents", "bitmap")

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, None
        for batch in batches:
            numbers = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]).tolist()
            for start, stop in itertools.pairwise([*cuts, len(numbers)]):
                if numbers[start] != block:
                    if block is not None:
                        yield _score_rows(block, sums)
                    block, sums = numbers[start], np.zeros((2, BLOCK_DOCUMENTS), np.int64)
                _add_scores(sums, batch.slice(start, stop - start))
        if block is not None:
            yield _score_rows(block, sums)

    return (
        postings.join(counts, ["a", "b"])
        .select("block", "plane", "documents", "bitmap", "score", "best")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(give_back, _SCORES)
    )


def _add_scores(sums: np.ndarray, postings: pa.RecordBatch) -> None:
    """Add the scores of one block's postings to the documents in their bitmaps."""
    plane, documents, score, best = (postings.column(name).to_numpy(zero_copy_only=False) for name in ("plane", "documents", "score", "best"))
    weight = 1 << np.maximum(plane - 1, 0).astype(np.int64)
    bitmaps = postings.column("bitmap").to_pylist()
    listed = np.array(list(map(len, bitmaps))) == 2 * documents
    position = np.frombuffer(b"".join(itertools.compress(bitmaps, listed)), "<u2")
    times = documents[listed]
    np.add.at(sums[0], position, np.repeat((weight * best)[listed], times))
    np.add.at(sums[1], position, np.repeat((weight * score)[listed], times))
    for row in np.flatnonzero(~listed):
        position = np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[row], np.uint8)))
        sums[0, position] += weight[row] * best[row]
        sums[1, position] += weight[row] * score[row]


def _score_rows(block: int, sums: np.ndarray) -> pa.RecordBatch:
    position = np.flatnonzero(sums[1])
    columns = [np.full(len(position), block), position.astype(np.int32), *sums[:, position]]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=_arrow_schema(_SCORES))


def align_documents(docs: DataFrame, vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """Token, group and link counts per row of ``docs``, with corpus-wide scores of its links.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum (see ``link_scores``) and
    groups_sha256, the digest of the groups as ``a1,a2|b1;a3|b2,b3``. Rows without tokens (see
    ``index_alignments``) have zeros and ''. Other columns of ``docs`` are not read.
    """
    index = index_alignments(docs, vocabulary_path, piece_model_path)
    rows = index.filter("position IS NOT NULL").select("block", "position", *[part.split()[0] for part in _COUNTS.split(", ")])
    zero = F.lit(0).cast("long")
    return rows.join(link_scores(index), ["block", "position"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's aligned tokens; both vocabularies lie in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in (VOCABULARY, PIECE_MODEL))
    return align_documents(read_documents(spark, data_dir), *paths)

"""Counting the tokens of a byte-pair vocabulary without producing their ids.

A text is cut into pieces by the tokenizer's split pattern. In each piece the adjacent pair
with the lowest merge rank is merged again and again: the symbols form a linked list and the
pairs wait in a heap. The count is the number of initial symbols minus the number of merges.
Counts of short pieces are kept in a bounded cache, as most pieces occur often.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents

VOCABULARY = "byte_bpe_50k.json"
#: Documents of more tokens do not fit one training sequence.
SEQUENCE_TOKENS = 512
#: The split pattern that byte-level vocabularies of this kind are built with.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same pieces for the standard library's faster engine, which has no letter and number
#: categories. They agree on texts without the characters of _UNUSUAL.
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d]+| ?\d+| ?[^\s\w]+|\s+(?!\S)|\s+").findall
_UNUSUAL = re.compile("[_\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]").search
_CACHED_PIECES = 600_000
_CACHED_LENGTH = 40


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for characters from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairMerger(dict):
    """Token counts of pieces; a missing piece is counted when it is looked up."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the content of a tokenizer's JSON file."""
        super().__init__()
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.symbols = [ids[c] for c in byte_characters()]
        #: Rank of a pair of symbols (left << 20 | right), and the symbol each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 20 | ids[right]] = rank
            self.made.append(ids[left + right])
        self.pieces = regex.compile(PIECES).findall
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, piece: str) -> int:
        count = self.count_piece(piece.encode())
        if len(piece) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def count_piece(self, piece: bytes) -> int:
        """Symbols left after all merges of one piece."""
        rank_of, made = self.ranks.get, self.made
        symbols = [self.symbols[b] for b in piece]
        size = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        # Heap entries are rank << 32 | position: lowest rank first, then leftmost.
        heap = [
            rank << 32 | at
            for at in range(size - 1)
            if (rank := rank_of(symbols[at] << 20 | symbols[at + 1])) is not None
        ]
        heapify(heap)
        merged = 0
        while heap:
            entry = heappop(heap)
            at, symbol = entry & 0xFFFFFFFF, made[entry >> 32]
            right = after[at]
            # Entries go stale when a neighbour was merged meanwhile.
            if symbols[at] < 0 or right >= size:
                continue
            now = rank_of(symbols[at] << 20 | symbols[right])
            if now is None or made[now] != symbol:
                continue
            symbols[at], symbols[right] = symbol, -1
            merged += 1
            follows = after[at] = after[right]
            if follows < size:
                before[follows] = at
                if (rank := rank_of(symbol << 20 | symbols[follows])) is not None:
                    heappush(heap, rank << 32 | at)
            precedes = before[at]
            if precedes >= 0 and (rank := rank_of(symbols[precedes] << 20 | symbol)) is not None:
                heappush(heap, rank << 32 | precedes)
        return size - merged

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string inside it is one token."""
        if self.special and (parts := self.special.split(text))[1:]:
            return len(parts) - 1 + sum(self.count_plain(part) for part in parts)
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        pieces = self.pieces if _UNUSUAL(text) else _PLAIN_PIECES
        return sum(map(self.__getitem__, pieces(text)))


@lru_cache(maxsize=1)
def _merger(vocabulary: str) -> PairMerger:
    """One merger per Python worker, kept with its cache from task to task."""
    return PairMerger(vocabulary)


def token_counter(spark: SparkSession, vocabulary_path: str):
    """A column function that counts tokens; the vocabulary file is read once, on the driver."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = _merger(vocabulary.value)
        for batch in texts:
            yield batch.map(merger.count).astype("int64")

    return count


def count_tokens(docs: DataFrame, count, text: Column | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row of ``docs``.

    NULL and empty texts have no bytes and no tokens; repeated rows are counted each.
    """
    text = F.coalesce(docs["text"] if text is None else text, F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary lies in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counter = token_counter(spark, os.path.join(folder, VOCABULARY))
    return count_tokens(read_documents(spark, data_dir), counter)

"""Document fingerprints from invertible Bloom lookup sketches.

A text is cut into paragraphs, and every paragraph's digest is added to a few cells of a small
sketch. Subtracting the sketches of two versions leaves the paragraphs that differ; peeling
cells that hold a single digest recovers those digests one by one. If too many differ for the
sketch, the comparison is retried with a larger one. The share of common paragraphs is the
likeness of two texts.

Paragraphs are lines; longer lines are also cut after words chosen by their hash, so that an
edit changes only the paragraphs it touches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import NOT_SPACE, mixed, stretch_hashes, text_slices, utf8, word_hashes, words
from .common import read_documents

#: Cells of a fingerprint; each digest goes to one cell in each third.
CELLS = 24
HASHES = 3
#: One word in so many ends a paragraph.
PARAGRAPH_WORDS = 4
_NEWLINE = 0x0A


class Digests:
    """Paragraph digests of many texts: ``values`` of text i are in [cuts[i], cuts[i + 1])."""

    def __init__(self, texts: list[str]):
        data, bounds = utf8(pa.array(texts, pa.large_string()))
        starts, ends, _ = words(data, bounds, NOT_SPACE)
        hashes = word_hashes(data, starts, ends)
        stops = np.concatenate(
            [ends[hashes % np.uint64(PARAGRAPH_WORDS) == 0], np.flatnonzero(data == _NEWLINE) + 1, bounds[1:]]
        )
        stops = np.unique(stops[stops > 0])
        begins = np.concatenate([[0], stops[:-1]]) if len(stops) else stops
        text = np.searchsorted(bounds, begins, "right") - 1
        values = stretch_hashes(data.astype(np.uint64) + np.uint64(1), begins, stops)
        # Repeated paragraphs are told apart by their number, or they would cancel out.
        order = np.lexsort((values, text))
        values, text = values[order], text[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
        self.values = mixed(values + (np.arange(len(values)) - first).astype(np.uint64))
        self.cuts = np.searchsorted(text, np.arange(len(texts) + 1))

    def of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``texts``, digest) of all paragraphs of the given texts."""
        sizes = self.cuts[texts + 1] - self.cuts[texts]
        place = np.repeat(np.arange(len(texts)), sizes)
        nth = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return place, self.values[self.cuts[texts][place] + nth]


class Sketches:
    """One sketch of ``cells`` cells for each of ``count`` texts."""

    def __init__(self, count: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(count * cells, np.int32)
        self.keys = np.zeros(count * cells, np.uint64)
        self.checks = np.zeros(count * cells, np.uint32)

    def add(self, place: np.ndarray, digests: np.ndarray, sign) -> None:
        """Add digests (sign 1) to the sketches at ``place``, or take them away (-1)."""
        third = self.cells // HASHES
        check = _check(digests)
        for turn in range(HASHES):
            spot = mixed(digests + np.uint64(turn * 0x632BE5AB + 1)) % np.uint64(third)
            cell = place * self.cells + turn * third + spot.astype(np.int64)
            np.add.at(self.counts, cell, sign)
            np.bitwise_xor.at(self.keys, cell, digests)
            np.bitwise_xor.at(self.checks, cell, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """(digests recovered per sketch, whether its cells are all empty now)."""
        size = len(self.counts) // self.cells
        recovered = np.zeros(size, np.int64)
        while True:
            single = np.flatnonzero((np.abs(self.counts) == 1) & (_check(self.keys) == self.checks))
            if not len(single):
                break
            place, digests, signs = single // self.cells, self.keys[single], self.counts[single]
            _, once = np.unique(digests ^ mixed(place.astype(np.uint64) + np.uint64(1)), return_index=True)
            self.add(place[once], digests[once], -signs[once])
            recovered += np.bincount(place[once], minlength=size)
            # Only a damaged sketch yields more digests than it has cells.
            if (recovered > self.cells).any():
                break
        left = (self.counts != 0) | (self.keys != 0)
        return recovered, ~left.reshape(size, self.cells).any(1)

    def encoded(self) -> list[str]:
        """Every sketch as text."""
        size = len(self.counts) // self.cells
        parts = [a.reshape(size, -1).view(np.uint8) for a in (self.counts, self.keys, self.checks)]
        return [base64.b64encode(row.tobytes()).decode() for row in np.concatenate(parts, 1)]


def _check(digests: np.ndarray) -> np.ndarray:
    return (mixed(digests ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def fingerprints(digests: Digests) -> list[str]:
    """The fingerprint of every text."""
    everything = np.arange(len(digests.cuts) - 1)
    sketches = Sketches(len(everything), CELLS)
    sketches.add(*digests.of(everything), 1)
    return sketches.encoded()


def likeness(one: Digests, texts: np.ndarray, other: Digests, others: np.ndarray) -> np.ndarray:
    """Common paragraphs over all paragraphs, for pairs of texts; 1 if both are empty."""
    sizes = (one.cuts[texts + 1] - one.cuts[texts]) + (other.cuts[others + 1] - other.cuts[others])
    different = np.zeros(len(texts), np.int64)
    waiting, cells = np.arange(len(texts)), CELLS
    while len(waiting):
        sketches = Sketches(len(waiting), cells)
        sketches.add(*one.of(texts[waiting]), 1)
        sketches.add(*other.of(others[waiting]), -1)
        recovered, done = sketches.peel()
        different[waiting[done]] = recovered[done]
        waiting, cells = waiting[~done], cells * 4
    return (sizes - different + (sizes == 0)) / (sizes + different + (sizes == 0))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of the ``following`` one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def in_order_with_heads(docs: DataFrame) -> DataFrame:
    """Documents sorted by id within partitions, each range followed by the next one's head.

    Ids are cut into ranges at their quantiles. The first document of every range also goes,
    marked ``borrowed``, to the end of the range before it (the very first one to the last),
    so a task sees each of its documents followed by its successor. NULL ids come first;
    repeated ids are ordered by a hash of the text.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * partitions
    lowest = F.lit(-(2**63))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", lowest).alias("key"))
    steps = [n / ranges for n in range(1, ranges)]
    cuts = keyed.agg(F.percentile_approx("key", steps, 10 * ranges)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right").astype(np.int32))

    # One row per range.
    heads = keyed.select("key", range_of("key").alias("part")).groupBy("part").agg(F.min("key").alias("head"))
    found = sorted((r.part, r["head"]) for r in heads.collect())
    lenders = np.array([head for _, head in found], np.int64)
    borrowers = np.array([part for part, _ in found[-1:] + found[:-1]], np.int32)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy()
        own = np.searchsorted(cuts, values, "right")
        at = np.searchsorted(lenders, values, "right") - 1
        return pd.Series(
            [[part, borrowers[n]] if lenders[n] == value else [part] for part, n, value in zip(own, at, values, strict=True)]
        )

    placed = keyed.select("doc_id", "text", "key", F.posexplode(places("key")).alias("borrowed", "part"))
    return (
        placed.repartition(partitions, "part")
        .sortWithinPartitions("part", "borrowed", "key", F.xxhash64("text"), "text")
        .select("doc_id", "text", "borrowed")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: fingerprints of its text and of an edited version, and likenesses.

    The edited version has the last quarter of the text replaced by the start of the next
    document's (see ``edited`` and ``in_order_with_heads``). NULL counts as empty text, whose
    fingerprint has only empty cells. Repeated rows follow each other; an empty table gives an
    empty result.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in text_slices(batches):
            rows = last + list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            last = rows[-1:]
            # Each row but the last is followed by its successor; borrowed ones are only that.
            own = np.array([n for n, row in enumerate(rows[:-1]) if not row[2]], np.int64)
            if not len(own):
                continue
            changed = [edited(rows[n][1], rows[n + 1][1]) for n in own]
            plain, altered = Digests([row[1] for row in rows]), Digests(changed)
            prints = fingerprints(plain)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": [rows[n][0] for n in own],
                    "n_chars": [len(rows[n][1]) for n in own],
                    "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in changed],
                    "fingerprint": [prints[n] for n in own],
                    "edited_fingerprint": fingerprints(altered),
                    "near_edited": likeness(plain, own, altered, np.arange(len(own))),
                    "near_next": likeness(plain, own, plain, own + 1),
                },
                schema=schema,
            )

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return in_order_with_heads(docs).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited version."""
    return fingerprint_documents(read_documents(spark, data_dir))

"""Periodic runs: stretches of words that repeat one period at least four times over.

At every scale t (8, 16, 32, ...) a synchronising set picks places by what follows them: a place
is in it if, among the hashes of the t-word windows that start there and at the next t places, the
lowest is the first or the last. Equal contexts of 2t words are therefore picked alike, and a run
of period t to 2t has two picked places one period apart. So each picked place and the next one
with an equal context propose their distance as a period, which is then followed as far as it
holds in both directions.

Windows that are themselves highly periodic (period t/4 or less) are left out of the hashing, as
their ties would pick every place. Their runs are known from the smaller scales by then. Periods
under 8 are found by comparing each word with the one that many places on.

All documents of a batch are one sequence, with a mark after each that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import NOT_SPACE, mixed, rolling_hashes, stretch_hashes, text_slices, utf8, word_hashes, words

#: Times that a run holds its period, and words that it has at least.
REPEATS, LEAST_WORDS = 4, 6
#: Periods below this one are found by direct comparison; the smallest scale.
FIRST_SCALE = 8

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_HIGHEST = np.uint64(2**64 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :])


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flags of the places inside any stretch [start, end)."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _small_periods(values: np.ndarray) -> Iterator[np.ndarray]:
    """(start, end, period) of all runs with a period below FIRST_SCALE, multiples included."""
    for period in range(1, FIRST_SCALE):
        same = np.zeros(max(len(values) - period, 0) + 2, np.int8)
        same[1:-1] = values[period:] == values[:-period]
        change = np.diff(same)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = ends - starts >= (REPEATS - 1) * period
        yield np.stack([starts[long], ends[long] + period, np.full(long.sum(), period)], 1)


def synchronising_set(values: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The places picked at one scale; ``runs`` holds all runs of period ``scale / 4`` or less."""
    hashes = rolling_hashes(values, scale)
    if len(hashes) <= scale:
        return np.zeros(0, np.int64)
    inner = runs[(runs[:, 2] * 4 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    hashes[_covered(inner[:, 0], inner[:, 1] - scale + 1, len(hashes))] = _HIGHEST
    lowest = _sliding_minimum(hashes, scale + 1)
    picked = (lowest == hashes[: len(lowest)]) | (lowest == hashes[scale:])
    return np.flatnonzero(picked & (lowest != _HIGHEST))


class _Agreement:
    """How far two places of a sequence have equal words, by hashes of whole stretches."""

    def __init__(self, values: np.ndarray):
        self.powers = np.full(len(values) + 1, 0x9E3779B97F4A7C15, np.uint64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        self.sums = np.append(np.uint64(0), np.cumsum(values * self.powers[:-1]))

    def _equal(self, left: np.ndarray, period: np.ndarray, size: np.ndarray) -> np.ndarray:
        right = left + period
        return (self.sums[left + size] - self.sums[left]) * self.powers[period] == self.sums[right + size] - self.sums[right]

    def reach(self, left: np.ndarray, period: np.ndarray, backward: bool) -> np.ndarray:
        """Equal words from ``left`` and ``left + period`` on, or before both."""
        low = np.zeros(len(left), np.int64)
        high = left.copy() if backward else len(self.sums) - 1 - left - period
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            equal = self._equal(left - middle if backward else left, period, middle)
            low, high = np.where(open_ & equal, middle, low), np.where(open_ & ~equal, middle - 1, high)
        return low


def find_runs(values: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every maximal run in a sequence of hashed words, in that order.

    ``longest`` bounds the words of a run, such as those of the longest document.
    """
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_small_periods(values)])
    agreement = _Agreement(values)
    scale = FIRST_SCALE
    while scale * REPEATS <= longest:
        place = synchronising_set(values, scale, runs)
        context = stretch_hashes(values, place, place + 2 * scale)
        order = np.lexsort((place, context))
        place, context = place[order], context[order]
        period = np.diff(place)
        proposed = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale)
        left, period = place[:-1][proposed], period[proposed]
        start = left - agreement.reach(left, period, backward=True)
        end = left + period + agreement.reach(left, period, backward=False)
        long = end - start >= REPEATS * period
        runs = np.append(runs, np.stack([start, end, period], 1)[long], 0)
        scale *= 2
    # One stretch has one run: multiples of its period and repeated proposals go.
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batch_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(words, runs, collapsed text) of every text."""
    data, bounds = utf8(texts)
    starts, ends, firsts = words(data, bounds, NOT_SPACE)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    # Text i has i marks before it.
    values = mixed(np.arange(len(starts) + len(n_words), dtype=np.uint64) | np.uint64(1 << 63))
    values[np.arange(len(starts)) + owner] = word_hashes(data, starts, ends)
    runs = find_runs(values, int(n_words.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    of = np.searchsorted(firsts[:-1] + np.arange(len(n_words)), runs[:, 0], "right") - 1
    runs[:, :2] -= of[:, None]
    dropped = _covered(runs[:, 0] + runs[:, 2], runs[:, 1], len(starts))
    columns = [pa.array(column) for column in (runs[:, 0] - firsts[of], runs[:, 1] - runs[:, 0], runs[:, 2])]
    offsets = np.append(0, np.cumsum(np.bincount(of, minlength=len(n_words))))
    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))

    starts, ends, owner = starts[~dropped], ends[~dropped], owner[~dropped]
    spaced = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    until = np.cumsum(ends - starts + spaced)
    kept = np.full(int(until[-1]) if len(until) else 0, 0x20, np.uint8)
    inside = np.ones(len(kept), bool)
    inside[until[spaced] - 1] = False
    kept[inside] = data[_covered(starts, ends, len(data))]
    text_ends = np.append(0, until)[np.searchsorted(owner, np.arange(len(n_words) + 1))]
    collapsed = pa.LargeStringArray.from_buffers(len(n_words), pa.py_buffer(text_ends.astype(np.int64).tobytes()), pa.py_buffer(kept.tobytes()))
    return pa.array(n_words, pa.int64()), listed, collapsed.cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) per row of ``docs``.

    Words are what white space separates. ``runs`` lists all runs by start, then period: first
    word (from 0), length and smallest period. A run holds its period four times, has at least
    six words and goes as far as the period does. ``collapsed`` joins with one space the words that
    no run has after its first period. NULL and empty texts have no words; rows are taken one by
    one, so repeated rows and NULL ids change nothing. Other columns of ``docs`` are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [batch.column("doc_id"), *_batch_runs(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, the longest one, and digests of its runs and words.

    Of equally long runs the first counts, then the one of the smallest period; without runs its
    columns are NULL. ``exponent_milli`` is how often the run holds its period, in thousandths.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

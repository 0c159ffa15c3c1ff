"""Sorting all suffixes of a text by induction, with the common prefixes of neighbours.

Sampled suffixes (those that start where the text turns from falling to rising) are sorted
first. All others follow from them: the suffix one place before a sorted one belongs to the
queue of its own first symbol, behind those already there. One sweep over the queues in rising
order yields the falling suffixes, and a second one in the opposite direction the rising ones.
Queue entries carry the length of the prefix they share with the entry before them; it is one
more than the least such length between the suffixes that induced both.

Entries are handled in arrays, a queue at a time. Queues keep a bounded part in memory and the
rest in temporary files of the worker.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

#: Entries of all queues together that stay in memory.
IN_MEMORY = 1 << 24


class SuffixQueues:
    """First-in, first-out queues of (position, common prefix), one per symbol."""

    def __init__(self, in_memory: int = IN_MEMORY):
        self.room = in_memory
        self.held: dict[int, list[np.ndarray]] = defaultdict(list)
        self.files: dict[int, tempfile.SpooledTemporaryFile] = {}
        self.size = 0

    def push(self, symbol: int, positions: np.ndarray, shared: np.ndarray) -> None:
        self.held[symbol].append(np.stack([positions, shared]))
        self.size += len(positions)
        if self.size > self.room:
            for of, parts in self.held.items():
                file = self.files.setdefault(of, tempfile.TemporaryFile())
                file.write(np.concatenate(parts, 1).T.tobytes())
            self.held.clear()
            self.size = 0

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        """Everything pushed for a symbol, in order."""
        parts = self.held.pop(symbol, [])
        self.size -= sum(part.shape[1] for part in parts)
        if file := self.files.pop(symbol, None):
            file.seek(0)
            parts.insert(0, np.frombuffer(file.read(), np.int64).reshape(-1, 2).T)
            file.close()
        both = np.concatenate(parts, 1) if parts else np.zeros((2, 0), np.int64)
        return both[0], both[1]


class _Minima:
    """The least value in any range of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minima over [low, high], both inclusive."""
        out = np.empty(len(low), np.int64)
        level = np.frexp(high - low + 1)[1] - 1
        for at in np.unique(level):
            of = level == at
            out[of] = np.minimum(self.levels[at][low[of]], self.levels[at][high[of] - (1 << at) + 1])
        return out


def _preceding(text, positions, shared, wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, symbol, common prefix) of the suffixes one before those at places ``wanted``.

    They come by symbol; the first of a symbol has no prefix in common beyond the symbol.
    """
    before = positions[wanted] - 1
    order = np.argsort(text[before], kind="stable")
    before, wanted = before[order], wanted[order]
    symbol = text[before]
    common = np.ones(len(before), np.int64)
    same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
    if len(same):
        common[same] += _Minima(shared).between(wanted[same - 1] + 1, wanted[same])
    return before, symbol, common


def _induce(text: np.ndarray, runs: np.ndarray, seeds: dict, symbols: range, in_memory: int) -> dict:
    """{symbol: (positions, common prefixes)} of the suffixes that the ``seeds`` induce.

    ``text`` is such that induced suffixes precede the seeds of the same symbol; ``runs`` has the
    length of the run of equal symbols from each position on.
    """
    queues, sorted_suffixes = SuffixQueues(in_memory), {}
    for symbol in symbols:
        positions, shared = queues.pop(symbol)
        rounds, turn = [(positions, shared)], 1
        while len(positions):
            # The same symbol once more: these follow in the same queue.
            again = np.flatnonzero((positions > 0) & (text[positions - 1] == symbol))
            if not len(again):
                break
            positions, _, shared = _preceding(text, positions, shared, again)
            shared[0] = turn
            rounds.append((positions, shared))
            turn += 1
        positions, shared = (np.concatenate(part) for part in zip(*rounds, strict=True))
        if len(shared):
            shared[0] = 0
        sorted_suffixes[symbol] = positions, shared
        more, more_shared = seeds.get(symbol, (positions[:0], shared[:0]))
        if len(more):
            more_shared = more_shared.copy()
            more_shared[0] = min(runs[positions[-1]], runs[more[0]]) if len(positions) else 0
            positions, shared = np.concatenate([positions, more]), np.concatenate([shared, more_shared])
        higher = np.flatnonzero((positions > 0) & (text[positions - 1] > symbol))
        if len(higher):
            before, of, common = _preceding(text, positions, shared, higher)
            cuts = np.append(np.flatnonzero(np.append(True, of[1:] != of[:-1])), len(of))
            for low, high in zip(cuts, cuts[1:], strict=False):
                queues.push(int(of[low]), before[low:high], common[low:high])
    return sorted_suffixes


def _sort_samples(text: np.ndarray, samples: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Samples in order of their first ``depth`` symbols, and the prefixes neighbours share.

    Groups of samples that agree so far are refined by their next eight symbols; samples that
    stand alone are done. Prefixes are counted up to ``depth`` and end with their text.
    """
    padded = np.concatenate([text, np.zeros(depth + 8, text.dtype)])
    rank = np.zeros(len(samples), np.int64)
    shared = np.zeros(len(samples), np.int64)
    order, open_ = np.arange(len(samples)), np.arange(len(samples))
    for level in range(0, depth, 4):
        if not len(open_):
            break
        # ``open_`` holds places in ``order`` whose samples are not told apart yet.
        at = samples[order[open_]] + level
        key = np.zeros(len(at), np.int64)
        for step in range(4):
            key = key << 9 | padded[at + step]
            # Texts end at symbol 0; nothing behind it counts.
            at = np.where(padded[at + step] == 0, len(text) - step, at)
        turn = np.lexsort((key, rank[open_]))
        order[open_], key = order[open_][turn], key[turn]
        group = rank[open_]
        inside = np.append(False, group[1:] == group[:-1])
        differs = np.append(True, key[1:] != key[:-1]) & inside
        spots = np.flatnonzero(differs)
        apart = key[spots] ^ key[spots - 1]
        shared[open_[spots]] = level + sum((apart >> shift == 0).astype(np.int64) for shift in (27, 18, 9))
        starts = ~inside | differs
        new = open_[np.maximum.accumulate(np.where(starts, np.arange(len(open_)), 0))]
        rank[open_] = new
        counts = np.bincount(np.cumsum(starts) - 1)[np.cumsum(starts) - 1]
        ended = key & 511 == 0
        # Equal samples whose text has ended share all of it.
        tied = np.flatnonzero(~starts & ended)
        tail = key[tied]
        shared[open_[tied]] = level + sum((tail >> shift & 511 != 0).astype(np.int64) for shift in (27, 18, 9))
        open_ = open_[(counts > 1) & ~ended]
    if len(open_):
        tied = open_[1:][rank[open_[1:]] == rank[open_[:-1]]]
        shared[tied] = depth
    return samples[order], shared


def sorted_suffixes(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, common): all suffixes in order, and the prefix each shares with the one before.

    ``text`` holds symbols 1 to 256, with a 0 at the end of each part; prefixes never reach past
    a 0. Order and common prefixes are exact for the first ``depth`` symbols; suffixes that agree
    that far may come in any order, and their common prefix is at least ``depth``.
    """
    text = text.astype(np.int64)
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    next_turn = np.repeat(turns, np.diff(np.append(-1, turns)))
    runs = next_turn - np.arange(len(text)) + 1
    following = np.append(text, text.max() + 1)[next_turn + 1]
    rising = following > text
    samples = np.flatnonzero(rising & np.append(False, ~rising[:-1]))
    samples, shared = _sort_samples(text, samples, depth)
    symbol = text[samples]
    cuts = np.searchsorted(symbol, np.arange(258))
    seeds = {c: (samples[cuts[c] : cuts[c + 1]], shared[cuts[c] : cuts[c + 1]]) for c in range(257)}
    falling = _induce(text, runs, seeds, range(257), in_memory)
    # The second sweep is the first one on the inverted alphabet, from the falling suffixes.
    inverted = {256 - c: _reversed(*entries) for c, entries in falling.items()}
    climbing = _induce(256 - text, runs, inverted, range(257), in_memory)
    ends = np.flatnonzero(text == 0)
    parts = [(ends, np.zeros(len(ends), np.int64))]
    for c in range(1, 257):
        low, high = falling[c], _reversed(*climbing[256 - c])
        if len(low[0]) and len(high[0]):
            high[1][0] = min(runs[low[0][-1]], runs[high[0][0]])
        parts += [low, high]
    order, common = (np.concatenate(part) for part in zip(*parts, strict=True))
    return order, common


def _reversed(positions: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same entries from last to first; each shares its prefix with the other neighbour."""
    return positions[::-1].copy(), np.append(0, shared[:0:-1])[: len(shared)]

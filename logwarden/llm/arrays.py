"""Words and rolling hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Hashes are 64-bit polynomials over the wrap-around integers, finished by a mixing step. The
powers of the base are invertible there, so the hash of any stretch comes from two entries of
a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
#: A random odd number for every byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words separated by white space: [^\x20\x09-\x0D].
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of digits, ASCII letters and anything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and keeps other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``max_bytes`` of ``text``, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts and ends; NULL is empty."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts): byte ranges of all words, and the first word of each text.

    ``firsts`` has one entry more than there are texts. Words never span two texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = table[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[:-1]
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & (~inside[1:] | opens[1:])
    ends = np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.full(size, base, np.uint64) for base in (_BASE, inverse))
        for powers in _powers:
            powers[0] = 1
            np.cumprod(powers, out=powers)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) of a sequence of 64-bit values."""
    powers, inverses = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words given by their byte ranges."""
    return stretch_hashes(BYTE_VALUES[data], starts, ends)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive values; empty if there are fewer."""
    count = max(0, len(values) - width + 1)
    starts = np.arange(count)
    return stretch_hashes(values, starts, starts + width)

"""Suffix-array dedup: bytes of long strings that occur earlier in the corpus are removed.

Stretches that may repeat (see ``repeats``) are gathered by their anchors, and all suffixes of a
batch of them are sorted by induction with the prefixes that neighbours share. Neighbours that
share a whole string are equal there; every occurrence but the earliest is removed. Strings at an
anchor that very many documents have are compared by hashes of the whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import read_documents
from .induced_sorting import sorted_suffixes
from .repeats import Window, anchor_groups, remove_repeats

#: Bytes of a string that counts as repeated, and of the run that anchors it.
STRING, ANCHOR = 100, 32
#: Stretches sorted at once.
BATCH = 8000


def _find_in(length: int):
    """Strings of ``length`` bytes that also start earlier, as spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[list[bytes], np.ndarray, np.ndarray] = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        for group, goes_on in anchor_groups(batches, BATCH):
            # An anchor with more stretches than one batch brings along the distinct ones so far.
            known, *places = seen if goes_on else ([], seen[1][:0], seen[2][:0])
            pieces = known + group.column("piece").to_pylist()
            node = np.concatenate([places[0], group.column("node").to_numpy()])
            start = np.concatenate([places[1], group.column("start").to_numpy()])
            # A stretch that came before as a whole goes as a whole; different ones are sorted.
            earliest: dict[bytes, int] = {}
            first = np.array([earliest.setdefault(piece, n) for n, piece in enumerate(pieces)])
            copies = np.flatnonzero((node != node[first]) | (start != start[first]))
            different = _that_may_share(group, pieces, first, len(known), length)
            row, low, high = _repeats_among([pieces[n] for n in different], node[different], start[different], length)
            row = different[row]
            fresh = row >= len(known)
            sizes = np.array([len(pieces[n]) for n in copies], np.int64)
            rows = pa.array(np.append(copies, row[fresh]) - len(known), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    group.column("node").take(rows),
                    group.column("text_key").take(rows),
                    pa.array(np.append(start[copies], low[fresh])),
                    pa.array(np.append(start[copies] + sizes, high[fresh])),
                ],
                names=["node", "text_key", "start", "end"],
            )
            seen = _pieces_of_last_anchor(group, known, places)

    return find


def _that_may_share(group: pa.RecordBatch, pieces: list[bytes], first: np.ndarray, known: int, length: int) -> np.ndarray:
    """Places of the distinct stretches that can hold a string twice or share one with another.

    Only stretches with the same anchor share strings. One that is alone with its anchor is left
    out, unless it may repeat itself: then the middle that all its strings have in common is in
    it twice.
    """
    anchor = group.column("anchor").to_numpy()
    anchor = np.append(np.repeat(anchor[:1], known), anchor)
    distinct = np.flatnonzero(first == np.arange(len(first)))
    opens = np.flatnonzero(np.append(True, np.diff(anchor[distinct]) != 0))
    sizes = np.diff(np.append(opens, len(distinct)))
    wanted = np.repeat(sizes > 1, sizes)
    for n in opens[sizes == 1].tolist():
        piece = pieces[distinct[n]]
        strings = len(piece) - length + 1
        middle = piece[strings - 1 : length]
        wanted[n] = not middle or piece.find(middle) != piece.rfind(middle)
    return distinct[wanted]


def _repeats_among(pieces: list[bytes], node: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of the spans of strings that are also at an earlier place.

    Piece i begins at byte ``start[i]`` of document ``node[i]``; spans are counted like that too.
    """
    if not pieces:
        return (np.zeros(0, np.int64),) * 3
    sizes = np.array([len(piece) for piece in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    parts = np.cumsum(sizes + 1) - 1
    text[parts] = 0
    order, common = sorted_suffixes(text, length)
    # Classes of equal strings: neighbours that share the whole length.
    joined = common >= length
    member = joined | np.append(joined[1:], False)
    suffix, cls = order[member], np.cumsum(~joined)[member]
    piece = np.searchsorted(parts, suffix, "left")
    at = suffix - (parts[piece] - sizes[piece]) + start[piece]
    node = node[piece]
    by_place = np.lexsort((at, node, cls))
    cls, piece, node, at = (a[by_place] for a in (cls, piece, node, at))
    opens = np.flatnonzero(np.append(True, cls[1:] != cls[:-1])[: len(cls)])
    first = np.repeat(opens, np.diff(np.append(opens, len(cls))))
    later = (node != node[first]) | (at != at[first])
    piece, at = piece[later], at[later]
    turn = np.lexsort((at, piece))
    piece, at = piece[turn], at[turn]
    # Strings that start one after the other are one span.
    cuts = np.append(True, (np.diff(at) != 1) | (np.diff(piece) != 0))[: len(at)]
    last = np.append(cuts[1:], True)[: len(at)]
    return piece[cuts], at[cuts], at[last] + length


def _pieces_of_last_anchor(group: pa.RecordBatch, known: list[bytes], places: list[np.ndarray]):
    """Distinct stretches with the batch's last anchor, each with its earliest place."""
    anchor = group.column("anchor").to_numpy()
    earliest = {}
    if anchor[0] == anchor[-1]:
        earliest = {piece: tuple(place) for piece, *place in zip(known, *places, strict=True)}
    of_last = group.slice(int(np.searchsorted(anchor, anchor[-1]))).select(["node", "start", "piece"])
    # Stretches come in order of place, so the first one is the earliest.
    for node, start, piece in zip(*(column.to_pylist() for column in of_last.columns), strict=True):
        earliest.setdefault(piece, (node, start))
    found = np.array(list(earliest.values()), np.int64).reshape(-1, 2)
    return list(earliest), found[:, 0], found[:, 1]


def remove_repeated_strings(docs: DataFrame, length: int = STRING, keep_bytes: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256[, kept]) for every row of ``docs``.

    A byte of a text (as UTF-8) is removed if any ``length`` bytes over it also start earlier: in
    a document with a smaller doc_id, or before in the same one. ``kept`` has the other bytes;
    characters may be cut. NULL and empty texts have no bytes. A NULL doc_id counts as the
    smallest; equal rows are one document.
    """

    def finish(text: str, removed: np.ndarray) -> tuple:
        data = text.encode()
        if len(removed) and removed[0, 1] == np.iinfo(np.int64).max:
            # A copy of an earlier text goes as a whole, if it is long enough.
            removed = np.array([[0, len(data)]] if len(data) >= length else [], np.int64).reshape(-1, 2)
        kept, at = [], 0
        for start, end in removed.tolist():
            kept.append(data[at:start])
            at = end
        clean = b"".join([*kept, data[at:]])
        done = len(data), len(data) - len(clean), len(removed), hashlib.sha256(clean).hexdigest(), clean
        return done[: 5 if keep_bytes else 4]

    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    return remove_repeats(docs, Window("byte", length, min(ANCHOR, length), within=True), _find_in(length), finish, columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing strings that occur earlier."""
    return remove_repeated_strings(read_documents(spark, data_dir), keep_bytes=False)

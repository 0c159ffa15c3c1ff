"""Substring dedup: words inside long passages that an earlier document has too are removed.

Suffixes (every word with those after it) are grouped by the anchor of their passage, and each
group's part of the suffix tree is grown from the top. Where too many documents share an anchor,
its suffixes are grouped by their whole passage instead, so a group stays small or has equal
passages only. A prefix is extended word by word for as long as several suffixes share it, so its
length varies; suffixes that stand alone are leaves and drop out. The nodes left at the depth of a window are the passages that
repeat, and runs of such windows are the maximal repeats.

Only suffixes that can repeat are looked at: see ``repeats``, whose anchors also decide which
suffixes meet in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .arrays import NOT_SPACE, utf8, word_hashes, words
from .common import read_documents
from .repeats import Window, anchor_groups, remove_repeats

#: Words of a passage that counts as repeated.
PASSAGE = 13
#: Words of the run that anchors a passage.
ANCHOR = 5
_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix, node): the suffixes below the suffix tree's nodes at full depth.

    ``suffixes`` has one row per suffix with its first words' hashes. Suffixes that share no
    full row with another are left out; nodes are numbered from 0 and come in order.
    """
    suffix, node = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for depth in range(suffixes.shape[1]):
        word = suffixes[suffix, depth]
        order = np.lexsort((word, node))
        suffix, node, word = suffix[order], node[order], word[order]
        splits = np.append(True, (node[1:] != node[:-1]) | (word[1:] != word[:-1]))[: len(node)]
        child = np.cumsum(splits) - 1
        inner = np.bincount(child, minlength=1)[child] > 1
        suffix, node = suffix[inner], child[inner]
    return suffix, np.cumsum(np.append(0, np.diff(node) > 0))[: len(node)] if len(node) else node


def _find_in(passage: int):
    """Windows of ``passage`` words that start in a document with a smaller id, as spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of an anchor with more stretches than fit one batch: its distinct windows so far.
        seen, first = np.zeros((0, passage), np.uint64), np.zeros(0, np.int64)
        for group, goes_on in anchor_groups(batches):
            if not goes_on:
                seen, first = seen[:0], first[:0]
            data, bounds = utf8(group.column("piece").cast(pa.string()))
            hashes = word_hashes(data, *(ends := words(data, bounds, NOT_SPACE))[:2])
            count = group.column("count").to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            windows = hashes[(ends[2][row] + nth)[:, None] + np.arange(passage)]
            node = group.column("node").to_numpy()[row]
            every, owner = np.concatenate([seen, windows]), np.concatenate([first, node])
            suffix, shared = deep_nodes(every)
            earliest = np.full(len(every), np.iinfo(np.int64).min)
            if len(suffix):
                lowest = np.minimum.reduceat(owner[suffix], np.flatnonzero(np.append(True, np.diff(shared) > 0)))
                earliest[suffix] = lowest[shared]
                later = suffix[(owner[suffix] > lowest[shared]) & (suffix >= len(seen))] - len(seen)
            else:
                later = suffix
            start = group.column("start").to_numpy()[row] + nth
            later.sort()
            # Consecutive windows of one stretch are one span.
            opens = np.append(True, (np.diff(later) != 1) | (np.diff(row[later]) != 0))[: len(later)]
            low, high = later[opens], later[np.append(opens[1:], True)[: len(later)]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(node[low]),
                    group.column("text_key").take(pa.array(row[low])),
                    pa.array(start[low]),
                    pa.array(start[high] + passage),
                ],
                names=["node", "text_key", "start", "end"],
            )
            last = group.column("anchor").to_numpy() == group.column("anchor")[-1].as_py()
            of_last = np.concatenate([np.ones(len(seen), bool), last[row]])
            seen, at = np.unique(every[of_last], axis=0, return_index=True)
            first = owner[of_last][at]

    return find


def _without(text: str, removed: np.ndarray) -> tuple[int, int, str, str]:
    found = _WORDS(text)
    kept, at = [], 0
    for start, end in removed.tolist():
        kept += found[at:start]
        at = end
    kept += found[at:]
    clean = " ".join(kept)
    return len(found), len(found) - len(kept), hashlib.sha256(clean.encode()).hexdigest(), clean


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE, keep_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256[, kept]) for every row of ``docs``.

    A word is removed if any ``passage`` consecutive words over it also start in a document with
    a smaller doc_id. Words are separated by ASCII white space; ``kept`` has the others joined by
    single spaces. NULL and empty texts have no words. A NULL doc_id counts as the smallest;
    rows that share a doc_id are one document and do not remove each other's words.
    """

    def finish(text: str, removed: np.ndarray) -> tuple:
        # A copy of an earlier text loses all its words, if it is long enough for a passage.
        whole = len(removed) and removed[0, 1] == np.iinfo(np.int64).max
        if whole and len(_WORDS(text)) < passage:
            removed = removed[:0]
        return _without(text, removed)[: 4 if keep_text else 3]

    columns = "n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_text
    window = Window("word", passage, min(ANCHOR, passage), within=False)
    return remove_repeats(docs, window, _find_in(passage), finish, columns)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing passages that earlier ones have."""
    return remove_repeated_passages(read_documents(spark, data_dir), keep_text=False)

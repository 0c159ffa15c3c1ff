"""Aligned tokens against a plain version that lists every link of every text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logwarden.llm import token_alignment
from logwarden.llm.common import read_documents
from logwarden.llm.token_alignment import PIECE_MODEL, Segments, Slice, align_documents, index_alignments, pair_counts
from logwarden.llm.token_counts import VOCABULARY, byte_characters

from .corpus import documents

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECE_MODEL)]


class Plain:
    """One text after the other, with both tokenizer libraries and loops."""

    def __init__(self):
        self.a = Tokenizer.from_file(PATHS[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}

    def groups(self, text):
        if not text:
            return []
        a = self.a.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(self.byte_of[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        spelled = (" " + text).encode()
        if b"".join(t for _, t in a) != spelled or b"".join(t for _, t in b) != spelled:
            return []
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
        found = []
        for number, side in enumerate((a, b)):
            at, group = 0, 0
            for i, token in side:
                if group == len(found):
                    found.append(([], []))
                found[group][number].append(i)
                at += len(token)
                group += at in ends[0] and at in ends[1]
        return found

    def expected(self, texts):
        linked = [Counter((a, b) for left, right in self.groups(t) for a in left for b in right) for t in texts]
        counts = Counter(pair for links in linked for pair in links)
        best = defaultdict(int)
        for (a, _), n in counts.items():
            best[a] = max(best[a], n)
        rows = []
        for text, links in zip(texts, linked):
            groups = self.groups(text)
            written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
            rows.append((
                sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
                sum(n for pair, n in links.items() if counts[pair] == best[pair[0]]),
                sum(n * counts[pair] for pair, n in links.items()),
                hashlib.sha256(written.encode()).hexdigest() if groups else "",
            ))
        return rows, counts, sum(linked, Counter())


@pytest.fixture(scope="module")
def plain():
    return Plain()


ODD = [
    None, "", " ", "two words", "two words", "two  words\n\n  apart ", "naïve 日本語 😀😀 text", "=" * 3000, "ab" * 4000, "the cat and the dog and the cat " * 300,
    "<|endoftext|> and </s> <0x41>", "é ▁ \xa0 　 \x00", (4, "same id, other text"), (None, "no id"), "x" * 70_000,
]


def test_odd_texts(spark, plain, monkeypatch):
    # Small limits, so blocks close early and segments are forgotten.
    monkeypatch.setattr(token_alignment, "BLOCK_ENTRIES", 5)
    monkeypatch.setattr(token_alignment, "CACHED_SEGMENTS", 3)
    texts = [row[1] if isinstance(row, tuple) else row for row in ODD]
    rows, counts, links = plain.expected(texts)
    docs = documents(spark, ODD).withColumnRenamed("lang", "block").withColumnRenamed("n_chars", "position")
    ids = [row[0] if isinstance(row, tuple) else number for number, row in enumerate(ODD)]
    found = align_documents(docs, *PATHS).collect()
    assert Counter(map(tuple, found)) == Counter((i, *row) for i, row in zip(ids, rows))
    pairs = pair_counts(index_alignments(docs, *PATHS)).collect()
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs} == {pair: (n, links[pair]) for pair, n in counts.items()}


def test_random_texts_are_cut_where_no_token_spans(plain):
    """Joined segments have the tokens of the whole text, whatever spaces are around words."""
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "\u3000", "a", "the", "'s", "12", "é", "日本", "😀", "_", "▁", "!", "=="]
    with open(PATHS[0], encoding="utf-8") as vocabulary, open(PATHS[1], "rb") as model:
        segments = Segments(vocabulary.read(), model.read())
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 15))) for _ in range(3000)]
    part = Slice(segments, texts)
    assert part.groups == [row[-1] for row in plain.expected(texts)[0]]


def test_empty_table(spark):
    assert align_documents(documents(spark, ["a"]).limit(0), *PATHS).count() == 0


def test_documents_match_the_plain_version(spark, data_root, plain):
    docs = read_documents(spark, f"{data_root}/sf0.001")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows, _, _ = plain.expected(list(texts.values()))
    found = align_documents(docs, *PATHS).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == dict(zip(texts, rows))

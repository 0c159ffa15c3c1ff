"""Token counts against the tokenizer library, on odd texts and given documents."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from logwarden.llm.common import read_documents
from logwarden.llm.token_counts import VOCABULARY, PairMerger, count_tokens, document_token_counts, token_counter

from .corpus import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_random_texts_match_the_library(library):
    with open(PATH, encoding="utf-8") as file:
        merger = PairMerger(file.read())
    pick = random.Random(7)
    parts = ["a", "th", "the", " ", "\n", "\t", "'s", "12", "½", "é", "日本", "😀", "_", "!", "\x1c", "́", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 15)))
        assert merger.count(text) == library(text), repr(text)


def test_odd_rows(spark, library):
    long = "na" * 60_000
    docs = documents(spark, [None, "", "two words", "two words", long, (2, "same id"), (None, "no id")])
    rows = count_tokens(docs, token_counter(spark, PATH)).collect()
    expected = [("", 0), ("", 1), ("two words", 2), ("two words", 3), (long, 4), ("same id", 2), ("no id", None)]
    assert sorted(map(str, rows)) == sorted(
        f"Row(doc_id={i}, n_bytes={len(t)}, n_tokens={library(t)}, over_limit={library(t) > 512})" for t, i in expected
    )
    assert count_tokens(docs.limit(0), token_counter(spark, PATH)).count() == 0


def test_documents_match_the_library(spark, data_root, library):
    texts = {r.doc_id: r.text for r in read_documents(spark, f"{data_root}/sf0.001").collect()}
    counted = document_token_counts(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: library(t) for i, t in texts.items()}

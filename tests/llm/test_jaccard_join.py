"""The similarity join against all pairs, in small and in block-wise groups."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from logwarden.llm import jaccard_join
from logwarden.llm.jaccard_join import choose_bands, join_similar, keep_one_of_each_class, similar_documents

from .corpus import documents


def ngrams(text, size=5):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    terms = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return frozenset(tuple(terms[n : n + size]) for n in range(max(1, len(terms) - size + 1))) if terms else frozenset()


def all_pairs(texts: dict, similarity=0.8) -> dict:
    """{doc_id: (class_id, n_links)} by comparing every pair of different sets."""
    sets = {}
    for doc in sorted(texts):
        if grams := ngrams(texts[doc]):
            sets.setdefault(grams, []).append(doc)
    root = {grams: docs[0] for grams, docs in sets.items()}
    parent = {doc: doc for doc in root.values()}
    links = dict.fromkeys(parent, 0)

    def find(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    owners = {}
    for grams in sets:
        for gram in grams:
            owners.setdefault(gram, set()).add(grams)
    for one in sets:
        for other in {o for gram in one for o in owners[gram]}:
            if root[one] < root[other] and len(one & other) >= similarity * len(one | other):
                links[root[one]] += 1
                links[root[other]] += 1
                low, high = sorted((find(root[one]), find(root[other])))
                parent[high] = low
    return {
        doc: (find(root[grams]), links[root[grams]]) if (grams := ngrams(text)) else (doc, 0)
        for doc, text in texts.items()
    }


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(similarity, 0.999, 500)
        assert 1 - (1 - similarity**rows) ** bands >= 0.999 and bands * rows <= 500
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999, 20)


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(spark, folder).collect()}
    assert found == all_pairs(texts)
    assert any(links for _, links in found.values())


def test_a_large_group_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    pick = random.Random(4)
    base = [f"word{n}" for n in range(120)]
    texts = {}
    for doc in range(90):
        copy = list(base)
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(120)] = f"new{doc}"
        texts[doc] = " ".join(copy)
    texts |= {doc: f"apart {doc} and nothing else is here" for doc in range(90, 110)}
    found = {r.doc_id: (r.class_id, r.n_links) for r in join_similar(documents(spark, list(texts.items()))).collect()}
    assert found == all_pairs(texts)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(1, None), (2, ""), (3, "?!"), (4, text), (5, text.upper()), (5, text.upper()), (6, "short"), (7, "short")]
    rows += [(8, "long " * 50_000), (None, text), (None, "alone in the table"), (None, None), (4, "another text of id four")]
    docs = documents(spark, rows).withColumns({"node": F.lit("clash"), "class_id": F.lit("clash")})
    found = sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in join_similar(docs).collect())
    expected = [(i, i, 0) for i in (1, 2, 3, 4, 4, 6, 8)] + [(5, 4, 0)] * 2 + [(7, 6, 0), (None, 4, 0)] + [(None, None, 0)] * 2
    assert found == sorted((str(a), str(b), n) for a, b, n in expected)
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 2, 3, 4, 4, 6, 8, None, None, None]))
    assert join_similar(docs.limit(0)).count() == 0


def test_different_texts_with_one_id(spark):
    base = " ".join(f"word{n}" for n in range(100))
    rows = [(1, f"{base} one"), (1, f"{base} two"), (2, f"{base} three"), (2, "nothing like the others at all")]
    docs = documents(spark, rows)
    found = sorted(tuple(r) for r in join_similar(docs).collect())
    assert found == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 2, 0)]
    kept = sorted((r.doc_id, r.text) for r in keep_one_of_each_class(docs).collect())
    assert len(kept) == 2 and kept[0] in rows[:2] and kept[1] == rows[3]

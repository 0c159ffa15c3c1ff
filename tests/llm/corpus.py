"""Small document tables for the corpus tests; all texts are made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, partitions: int = 3):
    """A documents table from texts, or from (doc_id, text[, source]) tuples."""
    full = []
    for number, row in enumerate(rows):
        if row is None or isinstance(row, str):
            row = (number, row)
        doc_id, text, source = (*row, "web")[:3]
        full.append((doc_id, text, "en", source, None if text is None else len(text)))
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)

"""The corpus pipeline from documents to shards."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        left.append(docs.count())
    assert before > left[0] > left[1] > left[2] > 0
    kept = {r.doc_id for r in docs.collect()}
    junk = [doc for doc, good in labels.items() if not good]
    assert len(kept & set(junk)) < 0.15 * len(junk)
    shards = corpus_pipeline.run(spark, folder)
    assert shards.count() == left[-1] and {r.doc_id for r in shards.select("doc_id").distinct().collect()} == kept

"""The quality network: held-out accuracy, odd rows and repeatable scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwarden.llm.quality import CHUNK, chunks, document_quality, keep_good_documents, score_quality

from .corpus import documents


def test_chunks_cover_every_byte():
    for size in (0, 1, 15, 16, 17, 24, 25, 1000):
        text = bytes(n % 255 + 1 for n in range(size))
        pieces = chunks(text)
        assert pieces.shape[1] == CHUNK
        assert b"".join(p[:8].tobytes() for p in pieces[:-1]) + pieces[-1].tobytes().rstrip(b"\0") == text


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = document_quality(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in judged}
    assert kept[1] > 0.98 and kept[0] < 0.15


def test_odd_rows(spark):
    good = [(n, f"plain words in a row number {n} follow each other") for n in range(40)]
    junk = [(n, f"BUY!! {n} NOW!! $$$ *** %%% ###") for n in range(40, 80)]
    rest = [(90, None), (91, ""), (92, "plain words in a row " * 9000), (92, "plain words in a row"), (None, "plain words")]
    docs = documents(spark, good + junk + rest).withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame(
        [(n, int(n < 40)) for n in range(80)] + [(5, None), (None, 1), (777, 1)], "doc_id long, quality int"
    )
    rows = score_quality(docs, labels).collect()
    assert len(rows) == 85 and all(0 <= r.quality_score <= 1 for r in rows)
    scores = {r.doc_id: r.quality_score for r in rows}
    assert scores[90] == scores[91]
    kept = {r.doc_id for r in keep_good_documents(docs, labels).collect()}
    assert set(range(40)) <= kept and not kept & set(range(40, 80)) and 92 in kept
    assert score_quality(docs.limit(0), labels).count() == 0
    # Labels of one class only: every text gets the same score.
    assert len({r.quality_score for r in score_quality(docs, labels.filter("quality = 1")).collect()}) == 1

"""The whole pipeline on documents whose fate is known."""

from __future__ import annotations

import os

import pytest
from made_texts import words
from pyspark.sql import functions as F

import corpus_pipeline


def test_good_documents_stay_once_and_the_others_go(frame, spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up insults, so that no real ones stand in the tests.
    good = [" ".join(words(i, 60 + i % 40)) for i in range(200)]
    toxic = [" ".join([*words(i + 500, 30), "blorgface", *words(i + 900, 30), "zibbler", "you"]) for i in range(60)]
    junk = [" | ".join(f"#{w}#" for w in words(i, 80)) for i in range(8)]
    copies = [good[0], good[1].upper(), f"{good[2]} more", "", None, "too short"]
    documents = frame([*good, *toxic, *junk, *copies])
    documents = documents.union(documents.where("doc_id IN (3, 4, 210)"))  # repeated rows
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= len(good))) for i in range(len(good) + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(good)))
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)


def test_junk_and_toxic_rows_without_an_id_go(frame, spark, scratch):
    # Made-up insults, so that no real ones stand in the tests.
    good = [" ".join(words(i, 60 + i % 40)) for i in range(201)]
    toxic = [" ".join([*words(i + 500, 30), "blorgface", *words(i + 900, 30), "zibbler", "you"]) for i in range(61)]
    junk = " | ".join(f"#{w}#" for w in words(1, 80))
    documents = frame([*good[:200], *toxic[:60], good[200], toxic[60], junk])
    documents = documents.withColumn("doc_id", F.when(F.col("doc_id") < 260, F.col("doc_id")))
    spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    passed = corpus_pipeline.good_quality(spark, documents, scratch)
    assert {r.text for r in passed.where("doc_id IS NULL").collect()} == {good[200], toxic[60]}
    assert [r.text for r in corpus_pipeline.not_toxic(spark, passed, scratch).where("doc_id IS NULL").collect()] == [good[200]]

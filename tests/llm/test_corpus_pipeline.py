"""Stages of the pipeline from raw documents to training sequences."""

import corpus_pipeline


def test_documents_are_scored_with_one_copy_of_their_text(spark, sf0001, monkeypatch):
    scored, score_quality = [], corpus_pipeline.score_quality
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda rows, model: scored.append(rows.schema) or score_quality(rows, model))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "'own' AS score")
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf0001)
    assert scored[0].simpleString().count("text:string") == 1
    assert kept.schema == docs.schema
    assert kept.exceptAll(docs).isEmpty() and not kept.isEmpty()

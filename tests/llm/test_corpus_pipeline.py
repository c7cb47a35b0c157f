"""The stages that choose documents, on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, lang string, text string"


def made_up_text(seed, n, letters="abcdefgh"):
    """Words of a made-up language that has 60 words."""
    words = ["".join(w) for w in np.random.default_rng(len(letters)).choice(list(letters), (60, 6))]
    return " ".join(np.random.default_rng(seed).choice(words, n))


def kept(frame):
    return sorted(r["doc_id"] for r in frame.collect())


def test_texts_that_no_sample_explains_are_dropped(spark):
    rows = [(i, "one", made_up_text(i, 120)) for i in range(70)]
    rows += [(100, None, made_up_text(1, 120, "opqrstuvwxyz")), (101, None, "short pqr"), (102, None, "12 ?"), (103, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert kept(corpus_pipeline.keep_known_languages(spark, docs, "")) == [*range(70), 101]


def test_texts_with_letters_stay_without_samples(spark):
    docs = spark.createDataFrame([(1, None, "oak"), (2, None, "?"), (3, None, None)], SCHEMA)
    assert kept(corpus_pipeline.keep_known_languages(spark, docs, "")) == [1]


def test_documents_more_likely_poor_than_good_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "table", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.quality, "fit_quality", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.quality, "quality_score", lambda *_: F.col("doc_id") / 10)
    docs = spark.range(10).withColumnRenamed("id", "doc_id")
    assert kept(corpus_pipeline.keep_good_quality(spark, docs, "")) == [5, 6, 7, 8, 9]


def test_one_row_stays_of_near_copies_and_rows_without_id_stay(spark):
    text, other = made_up_text(1, 100), made_up_text(2, 100)
    rows = [(1, "a", text), (1, "a", text), (2, "a", text + " end"), (3, "a", other), (3, "a", None), (None, "a", text)]
    found = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", text), (3, "a", other), (None, "a", text)]

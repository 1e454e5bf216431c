"""Stages of the corpus pipeline where labels are missing or one-sided."""

from __future__ import annotations

import corpus_pipeline

#: Made up for the test.
TEXTS = ["Some words", "слова", None, "", "12 $$"]


def test_without_languages_only_texts_without_letters_are_rejected(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(0, "Some words", None), (1, "слова", None)]


def test_labels_of_one_class_reject_nothing(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for toxic in (0, 1):
        folder = f"{tmp_path}/{toxic}"
        spark.createDataFrame([(0, toxic), (1, toxic)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert corpus_pipeline.reject_toxic(spark, docs, folder).count() == len(TEXTS)

"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def test_texts_without_any_label_stay(spark):
    texts = ["some words", None, "12 34", "", "другие слова"]
    docs = spark.createDataFrame([(i, text, None, 0) for i, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((row.doc_id, row.lang) for row in kept) == [(0, "und"), (4, "und")]


def test_documents_without_an_id_stay(spark):
    text = "one two three four five six seven eight"
    rows = [(1, text), (2, text), (None, text), (None, "other words"), (3, None), (None, None)]
    docs = spark.createDataFrame([(i, text, "en", 0) for i, text in rows], SCHEMA)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = [(row.doc_id, row.text) for row in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([row for row in rows if row[0] != 2], key=str)

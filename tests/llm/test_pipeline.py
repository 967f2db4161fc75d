"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tillflow.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA)


def test_documents_without_any_language_label_are_kept(spark):
    docs = documents(spark, [(1, "one text"), (2, "\u00e9t\u00e9"), (3, "12 !?"), (4, ""), (5, None)])
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {1, 2}


def test_near_copies_without_an_id_are_dropped(spark):
    text = lambda name: " ".join(f"{name}{n}" for n in range(60))
    rows = [(None, text("a")), (None, text("a") + " end"), (None, text("b")), (7, text("c") + " end"), (-3, text("c")),
            (2**63 - 1, text("d")), (None, text("d") + " end")]
    kept = corpus_pipeline.without_near_copies(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text[0]) for r in kept) == Counter([(None, "a"), (None, "b"), (-3, "c"), (2**63 - 1, "d")])


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    docs = documents(spark, [(None, " ".join(f"w{i}" for _ in range(10 + i % 7))) for i in range(200)])
    found = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    words = sum(len(r.text.split()) for r in found)
    target = mix_sources(docs).first().target
    assert abs(words - target) <= 20 and set(Counter(r.text for r in found).values()) == {1, 2}


def test_predicted_language_fills_missing_labels(spark):
    words = {"en": "the house and water with green", "de": "das haus und wasser mit grün"}
    rows = [(i, " ".join(words[lang].split()[i % 3:]), lang if i < 30 else None) for i in range(34) for lang in words]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows] + [(99, "12", "en", "s", 2)], SCHEMA)
    found = Counter((r.doc_id, r.lang) for r in corpus_pipeline.known_languages(spark, docs, "").collect())
    assert found == Counter((i, lang) for i in range(34) for lang in words)


def test_stages_keep_columns_whose_names_they_use_inside(spark):
    names = ["text_sha256", "kept_id", "row_key", "copies", "turn", "copy", "found", "digest", "doc"]
    docs = documents(spark, [(1, "a b c d e f g"), (2, "a b  c d e f g"), (2, "a b  c d e f g"), (3, "h i j k l m n")])
    for number, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(number))
    for stage, ids in ((corpus_pipeline.known_languages, [1, 2, 2, 3]), (corpus_pipeline.without_copies, [1, 3]),
                       (corpus_pipeline.without_near_copies, [1, 3]), (corpus_pipeline.mixed_sources, None)):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        rows = found.collect()
        assert all(tuple(r)[5:] == tuple(range(len(names))) for r in rows)
        assert ids is None or sorted(r.doc_id for r in rows) == ids


def test_no_documents(spark):
    empty = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0

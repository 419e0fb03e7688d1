"""Learned operators by their accuracy on held-out documents, and on odd rows."""

from __future__ import annotations

import os
import sys

import numpy as np

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from brute_texts import SCHEMA, odd_documents

import corpus_pipeline
from reelstore.llm import languages, quality_model, text_outliers
from reelstore.llm.expressions import corpus_table


def test_quality_of_held_out_documents(spark, medium):
    labels = {r.doc_id: r.quality for r in corpus_table(spark, medium, "labels").collect()}
    rows = [(r.score, labels[r.doc_id]) for r in quality_model.document_quality_scores(spark, medium).collect()
            if r.held_out and r.doc_id in labels]
    good, bad = [s for s, q in rows if q == 1], [s for s, q in rows if q == 0]
    assert len(bad) > 5 and np.mean([[g > b for b in bad] for g in good]) > 0.95


def test_quality_does_not_depend_on_the_partitions(spark, medium):
    docs, labels = (corpus_table(spark, medium, name) for name in ("documents", "labels"))
    one, other = (quality_model.fit_quality(docs.repartition(n), labels.repartition(n), rows_per_class=200) for n in (3, 11))
    assert one.offset == other.offset and (one.bucket_scores == other.bucket_scores).all()


def test_language_of_held_out_documents(spark, medium):
    lang = {r.doc_id: r.lang for r in corpus_table(spark, medium, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in languages.document_languages(spark, medium).collect() if r.held_out and lang[r.doc_id]]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97


def test_spans_of_a_mixed_text(spark, medium):
    docs = corpus_table(spark, medium, "documents")
    model = languages.fit_languages(docs)
    parts = {r.lang: " ".join(r.text.split()[:80]) for r in docs.filter("length(text) > 2000").collect()}
    mixed = spark.createDataFrame([(f"{parts['en']} {parts['de']}",)], "text string")
    spans = languages.label_languages(mixed, model).first().language.spans
    assert [s.lang for s in spans] == ["en", "de"]


def test_junk_is_an_outlier(spark, medium):
    labels = {r.doc_id: r.quality for r in corpus_table(spark, medium, "labels").collect()}
    rows = [r for r in text_outliers.document_quality_rules(spark, medium).collect() if not r.base_failed and r.doc_id in labels]
    assert np.mean([r.kept for r in rows if labels[r.doc_id] == 1]) > 0.99
    assert np.mean([r.kept for r in rows if labels[r.doc_id] == 0]) < 0.3


def test_odd_rows(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    for known in (docs, docs.limit(0)):
        labelled = languages.label_languages(docs, languages.fit_languages(known)).collect()
        assert len(labelled) == len(rows)
        assert all(r.language.lang == "und" for r in labelled if not any(c.isalpha() for c in r.doc.text or ""))
        model = quality_model.fit_quality(known, known.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
        scores = [r.score for r in quality_model.score_quality(docs, model).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_unlabelled_documents_stay(spark):
    rows = [(*r[:2], None, *r[3:]) for r in odd_documents()]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.count() == sum(any(c.isalpha() for c in r[1] or "") for r in rows)

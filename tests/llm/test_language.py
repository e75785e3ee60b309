from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from tabloom.llm import language, queries


def test_held_out_accuracy(spark, odd):
    tables = os.path.join(os.path.dirname(odd), "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(docs, "doc_id").filter("held_out").collect()
    assert len(found) > 150
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_code_length_follows_the_escapes(spark):
    docs = spark.createDataFrame([(1, "abab", "x"), (2, "zzzz", "y")], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    rows = language.identify_languages(docs.select("doc_id", "text"), model).collect()
    assert [r.lang_pred for r in rows] == ["x", "y"]
    # "x" knows of "bbb" only the context "b", where it saw one "a": two ways to go on.
    # "z" escapes from there, then from two symbols seen four times, to a uniform guess.
    width = int(model.symbols.max()) + 1
    b = int(model.symbols[ord("b")])
    known = model.context[(b * width + b) * width + b] * width
    assert np.isclose(model.lengths[known + model.symbols[ord("a")], 0], np.log(2))
    assert np.isclose(model.lengths[known + model.symbols[ord("z")], 0],
                      np.log(2) + np.log(6 / 2) + np.log(256))


def test_odd_rows(odd_docs, no_docs):
    model = language.train_languages(odd_docs)
    found = language.identify_languages(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred != "und") == letters
    assert language.identify_languages(no_docs, model).count() == 0


def test_tables_without_labelled_texts(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_languages(spark, str(tmp_path)).count() == 0
    rows = [(1, "some words", None, "a"), (2, "123", None, "a"), (3, "", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "length(text) AS n_chars")
    found = language.identify_languages(docs, language.train_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0)] * 3
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.identify(spark, docs, "").collect()] == [(1, "und")]
    assert corpus_pipeline.identify(spark, docs.limit(0), "").count() == 0


def test_found_languages_replace_wrong_labels(spark):
    # Made up for the test: one English text is labelled as German on purpose.
    english, german = "the cat and the dog went to the house", "der Hund und die Katze gehen nach Hause"
    rows = [(i, english, "en") for i in range(9)] + [(i, german, "de") for i in range(10, 19)]
    rows += [(20, english, "de"), (21, german, None), (22, "...", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'a' AS source", "length(text) AS n_chars")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify(spark, docs, "").collect()}
    assert got == {i: "en" if t == english else "de" for i, t, _ in rows if i != 22}

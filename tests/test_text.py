"""Text functions and term weighting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caudal.functions.categories import categories_plain, categories_repr, first_category
from caudal.functions.text import char_terms, last_field, word_pieces
from caudal.operators import documents, terms


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_word_pieces_split_on_four_blanks_only(spark):
    text = " Game\tgame.\n\nthe\r x  "
    assert _one(spark, word_pieces("v"), text) == ["Game", "game.", "the", " x"]
    assert _one(spark, word_pieces("v"), "") == []


def test_char_terms_count_code_points(spark):
    assert _one(spark, char_terms("v"), "aab a") == ["a", "a", "b", " ", "a"]
    assert _one(spark, char_terms("v"), "é😀") == ["é", "😀"]


def test_last_field(spark):
    assert _one(spark, last_field("v"), "{'a': 'b: c'}") == " c'}"
    assert _one(spark, last_field("v"), "no colon") == "no colon"
    assert _one(spark, last_field("v"), "") == ""


def test_category_renderings(spark):
    schema = "v array<array<string>>"
    cats = [["PC", "Games"], ["Mac"]]
    assert _one(spark, categories_repr("v"), cats, schema) == "[['PC', 'Games'], ['Mac']]"
    assert _one(spark, categories_repr("v"), [], schema) == "[]"
    assert _one(spark, categories_plain("v"), cats, schema) == "PC Games Mac"
    assert _one(spark, categories_plain("v"), [], schema) == ""
    assert _one(spark, first_category("v"), cats, schema) == "PC"
    assert _one(spark, first_category("v"), [], schema) is None
    assert _one(spark, first_category("v"), [[]], schema) is None


def test_tfidf_matches_mllib(spark):
    from pyspark.ml.feature import IDF, CountVectorizer

    docs = spark.createDataFrame(
        [("a", ["x", "y", "x"]), ("b", ["y", "z"]), ("c", ["y"]), ("d", [])], "item_id string, terms array<string>")
    tf = terms.term_frequencies(docs, ["item_id"])
    ours = {(r.item_id, r.term): r.weight for r in terms.tfidf(tf, terms.document_count(docs)).collect()}
    cv = CountVectorizer(inputCol="terms", outputCol="tf").fit(docs)
    vec = IDF(inputCol="tf", outputCol="w", minDocFreq=2).fit(cv.transform(docs)).transform(cv.transform(docs))
    for r in vec.collect():
        for i, w in zip(r.w.indices, r.w.values):
            assert ours[(r.item_id, cv.vocabulary[i])] == pytest.approx(w)
    # a term held by every document has idf 0; one held by one document is zeroed
    assert ours[("a", "x")] == 0.0


def test_hashed_buckets_keep_term_totals(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x", "w"]), ("b", ["y"])], "item_id string, terms array<string>")
    tf = terms.term_frequencies(docs, ["item_id"])
    hashed = terms.hashed_term_frequencies(tf, ["item_id"]).groupBy("item_id").agg(F.sum("tf").alias("n"))
    assert {r.item_id: r.n for r in hashed.collect()} == {"a": 4, "b": 1}
    b = terms.hashed_term_frequencies(tf, ["item_id"]).select("bucket").collect()
    assert all(0 <= r.bucket < terms.HASH_BUCKETS for r in b)


def test_description_words_are_counted_inside_their_row(spark):
    corpus = spark.createDataFrame([("a", "x the y\tx  x"), ("b", "the the"), ("c", ""), ("d", "y")], "item_id string, description string")
    stop = spark.createDataFrame([("the",)], "word string")
    counts = documents.description_term_counts(corpus, stop)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", "x", 3), ("a", "y", 1), ("d", "y", 1)]
    docs = spark.createDataFrame([("a", ["x", "y", "x", "w"]), ("b", ["y"]), ("c", [])], "item_id string, terms array<string>")
    hashed = terms.hashed_term_frequencies(docs, ["item_id"])
    folded = terms.hashed_term_frequencies(terms.term_frequencies(docs, ["item_id"]), ["item_id"])
    assert sorted(tuple(r) for r in hashed.collect()) == sorted(tuple(r) for r in folded.collect())
    assert hashed.dtypes == folded.dtypes
    for rows in (counts, hashed):
        assert "Aggregate" not in rows._jdf.queryExecution().executedPlan().toString()

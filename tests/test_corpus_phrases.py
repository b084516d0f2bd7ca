"""Corpus phrases against SQL, and as terms of a vocabulary."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quill.operators import phrases, tfidf
from quill.plans import text

from .conftest import duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {r[0]: r[1:] for r in duckdb_rows(data_dir, text.CORPUS_PHRASES_SQL, ["review_records", "stop_words"])}
    found = {r.phrase: (r["count"], r.score) for r in text.corpus_phrases(spark, data_dir).collect()}
    assert found.keys() == expected.keys() != set()
    for phrase, (count, score) in found.items():
        assert count == expected[phrase][0]
        assert score == pytest.approx(expected[phrase][1], rel=1e-6)


def test_score_of_a_known_table(spark):
    pairs = [("x", "y", 10), ("x", "o", 10), ("o", "y", 20), ("p", "q", 960)]
    frame = spark.createDataFrame(pairs, "x string, y string, count long")
    scores = {r.phrase: r.score for r in phrases.likely_phrases(frame).collect()}
    assert scores["x y"] == pytest.approx(46.4966, abs=1e-4)
    assert all(map(math.isfinite, scores.values()))


def test_phrases_enter_the_vocabulary(spark):
    docs = spark.createDataFrame([(1, "new york the new york"), (2, "york new york")], "reviewId long, text string")
    stops = spark.createDataFrame([("the",)], "word string")
    chosen = spark.createDataFrame([("new york",)], "phrase string")
    tokens = phrases.with_phrases(tfidf.tokens(docs, stops), chosen)
    assert tokens.where(F.col("token") == "new york").count() == 3
    assert "new york" in [r.term for r in tfidf.fit_vocabulary(tokens, 3).collect()]


def test_no_pairs_give_no_phrases(spark):
    assert phrases.likely_phrases(spark.createDataFrame([], "x string, y string, count long")).count() == 0

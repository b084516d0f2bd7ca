"""Sentence scoring with a small invented lexicon."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quill.functions.sentiment import Lexicon, score_tokens
from quill.operators import sentiment

# An invented lexicon; scores are exact in binary.
LEXICON = [
    ("good", "JJ", 0.5, 0.5, None),
    ("best", "JJ", 1.0, 0.25, None),
    ("terrible", "JJ", -1.0, 1.0, None),
    ("worthless", "JJ", -0.75, 0.75, None),
    ("very", "RB", None, None, 1.5),
    # A second sense, stray spaces and capitals: merged into "good".
    (" Good ", None, 0.25, None, None),
    ("nice", "JJ", 0.5, None, None),
]
LEX_SCHEMA = "word string, pos string, polarity double, subjectivity double, intensity double"


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEX_SCHEMA)


def _features(spark, lexicon, texts, limit=None):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "reviewId bigint, reviewText string")
    kwargs = {} if limit is None else {"limit": limit}
    return {r.reviewId: r for r in sentiment.with_sentiment(df, lexicon, **kwargs).collect()}


def test_merge_lexicon(spark, lexicon):
    merged = {r.word: r for r in sentiment.merge_lexicon(lexicon).collect()}
    assert merged["good"].polarity == pytest.approx(0.375)
    assert merged["good"].subjectivity == pytest.approx(0.5)
    assert merged["nice"].subjectivity == 0.0
    assert merged["very"].intensity == 1.5


@pytest.mark.parametrize("limit", [None, 0])
def test_review_statistics(spark, lexicon, limit):
    texts = [
        "Terrible box. Very best. It is blue.",
        "Not worthless at $3.50!",
        "It isn't very terrible",
        "",
        None,
        "never very very best",
    ]
    got = _features(spark, lexicon, texts, limit)
    r = got[0]
    # Sentences: terrible -> (-1, 1); very best -> (1.0 clamped, 0.375); none -> (0, 0).
    assert (r.min_polarity, r.max_polarity) == (-1.0, 1.0)
    assert r.avg_polarity == pytest.approx(0.0)
    assert (r.min_subjectivity, r.max_subjectivity) == (0.0, 1.0)
    assert r.avg_subjectivity == pytest.approx((1.0 + 0.375) / 3)
    assert r.max_min_or_max_polarity == -1.0 and r.magnitude_polarity == 1.0
    r = got[1]
    assert r.avg_polarity == pytest.approx(0.375) and r.avg_subjectivity == pytest.approx(0.75)
    r = got[2]
    assert r.avg_polarity == pytest.approx(0.5) and r.avg_subjectivity == pytest.approx(1.0)
    for empty in (3, 4):
        r = got[empty]
        assert [r[c] for c in sentiment.SENTIMENT_COLUMNS] == [0.0] * 8
    # "very best" after "very": only the nearest intensifier counts, and the
    # negation two tokens before the hit is not the one before the intensifier.
    r = got[5]
    assert r.avg_polarity == pytest.approx(1.0) and r.avg_subjectivity == pytest.approx(0.375)


def test_joined_scorer_matches_in_row(spark, lexicon):
    texts = ["Good. Not good! Very nice, isn't it? Best best worthless.", "nothing here", ""]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "reviewId bigint, reviewText string")
    sents = sentiment.sentences(df)
    a = sorted(sentiment.score_sentences(sents, lexicon).collect())
    b = sorted(sentiment.score_sentences(sents, lexicon, limit=0).collect())
    assert a == b
    assert len(a) == 6


def test_min_avg_max_law(spark, lexicon, sf001):
    from quill.plans import features

    feats = features.review_features(spark, sf001)
    bad = feats.where(
        (F.col("min_polarity") > F.col("avg_polarity") + 1e-12)
        | (F.col("avg_polarity") > F.col("max_polarity") + 1e-12)
        | (F.col("min_subjectivity") > F.col("avg_subjectivity") + 1e-12)
        | (F.col("avg_subjectivity") > F.col("max_subjectivity") + 1e-12)
    )
    assert bad.count() == 0
    nulls = feats.where(" OR ".join(f"{c} IS NULL" for c in feats.columns))
    assert nulls.count() == 0


def test_no_python_udf_in_feature_plan(spark, sf001):
    from quill.plans import features

    plan = features.review_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_style_drift_counts_match_selection(spark, sf001):
    from pyspark.sql import functions as F

    from quill.plans import features, reviews

    drift = features.author_style_drift(spark, sf001)
    per_author = {r.reviewerId: r.n for r in drift.groupBy("reviewerId").agg(F.sum("reviews").alias("n")).collect()}
    dated = (
        reviews.chosen_flagged(spark, sf001)
        .where(F.col("_chosen") & F.col("unixReviewTime").isNotNull())
        .groupBy("reviewerID")
        .count()
        .collect()
    )
    assert per_author == {r.reviewerID: r["count"] for r in dated}


def test_hits_of_a_sentence_are_found_once(spark):
    """Naming the hits in several expressions would find them again for each."""
    lex = Lexicon({"good": (0.5, 0.5, None), "bad": (-1.0, 0.25, None)})
    rows = spark.createDataFrame([(["good", "and", "bad"],), (["plain"],), ([],)], "tokens array<string>")
    scored = rows.select(score_tokens(F.col("tokens"), lex).alias("s"))
    assert [tuple(r.s) for r in scored.collect()] == [(-0.25, 0.375), (0.0, 0.0), (0.0, 0.0)]
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("filter(") == 1

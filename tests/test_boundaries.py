"""Cases at the edges: odd feed lines, very many features, empty keys, time zones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.operators import feed, tfidf
from quill.plans import feed as feed_jobs
from quill.plans import features, models, reviews, text

# Made-up reviews, whole and damaged.
GOOD = '{"reviewerID":"R1","asin":"A","reviewText":"ok","overall":5,"helpful":[1,2]}'
LINES = {
    GOOD: None,
    "﻿ " + GOOD + "\r": None,
    GOOD[:-1] + ',"extra":1,"extra":2}': None,
    GOOD + ' {"b":2}': "not_json",
    GOOD + "," + GOOD: "not_json",
    GOOD + " trailing": "not_json",
    GOOD + "}": "not_json",
    f"[{GOOD}]": "not_json",
    GOOD[:-1]: "not_json",
    "": "not_json",
    "1": "not_json",
    GOOD.replace("reviewerID", "reviewerId"): "missing_field",
    GOOD.replace("5", '"5"'): "bad_type",
}


def test_a_feed_line_is_exactly_one_object(spark):
    rows = [("feed/2014-07-24/part-0.jsonl", i, datetime.datetime(2014, 7, 24), x) for i, x in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, file_time timestamp, line string")
    found = {r.line: r.reason for r in feed.classify_feed_lines(lines).collect()}
    assert found == LINES


def test_thousands_of_features_are_all_kept(spark, tmp_path):
    names = [f"tfidf_{i:05d}" for i in range(6000)]
    vectors = spark.createDataFrame(
        [(0, {names[5]: 2.0, "tfidf_other": 1.0}), (1, {}), (2, {names[5999]: 3.0})],
        "reviewId long, weights map<string,double>",
    )
    dense = tfidf.densify(vectors, spark.createDataFrame([(n,) for n in reversed(names)], "name string"))
    rows = {r.reviewId: r.features for r in dense.collect()}
    assert [r.k for r in dense.select(F.map_keys("features").alias("k")).collect()] == [names] * 3
    assert rows[0][names[5]] == 2.0 and rows[2][names[5999]] == 3.0 and sum(rows[1].values()) == 0
    wide = tfidf.wide_table(dense, names)
    assert wide.columns == ["reviewId", *names]
    assert wide.where("reviewId = 2").select(names[5999], names[0]).first() == (3.0, 0.0)


def test_training_table_of_the_whole_corpus_has_no_feature_limit(spark, sf0001):
    rows = features.whole_corpus_training_table(spark, sf0001, threshold=0.05)
    sizes = rows.agg(F.min(F.size("features")), F.max(F.size("features")), F.count("*")).first()
    expected = text.select_threshold_features(spark, sf0001, threshold=0.05).count()
    assert sizes[0] == sizes[1] == expected > 1000
    assert sizes[2] == features.review_features(spark, sf0001).count()


@pytest.fixture
def far_west(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.session.timeZone", before)


def test_dates_dont_depend_on_the_session_time_zone(spark, sf001, far_west):
    def results():
        lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
        late = feed.lateness_report(feed.classify_feed_lines(lines)).collect()
        drift = features.author_style_drift(spark, sf001).select("reviewerId", "year", "reviews").collect()
        return sorted(late, key=str), sorted(drift, key=str)

    utc = results()
    far_west()
    assert results() == utc


def test_split_covers_the_chosen_reviews_without_their_texts(spark, sf001):
    split = features.train_test_split(spark, sf001)
    ids = [r.reviewId for r in reviews.top_author_reviews(spark, sf001).select("reviewId").collect()]
    assert sorted(r.reviewid for r in split.collect()) == sorted(ids)
    assert "reviewText" not in split._jdf.queryExecution().executedPlan().toString()


def test_deliveries_merged_in_turn_all_survive(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    tables = {}
    for half in (0, 1):
        tables[half] = str(tmp_path / f"delivery-{half}")
        part = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == half)
        part.write.parquet(f"{tables[half]}/feed_lines.parquet")
    spark.read.parquet(f"{sf0001}/review_records.parquet").write.parquet(f"{tables[0]}/review_records.parquet")

    def merge(data, name, before=None):
        rows = feed_jobs.upsert_reviews_from_feed(spark, data, str(tmp_path / name), before)
        return sorted(map(str, rows.collect()))

    merge(tables[0], "first")
    second = merge(tables[1], "second", str(tmp_path / "first"))
    assert second == merge(tables[1], "again", str(tmp_path / "second"))
    assert second == merge(sf0001, "at-once")


def test_a_saved_model_is_where_the_caller_wants_it(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    predicted = models.train_author_model(spark, sf001, path, max_iter=5).select("label", "prediction")
    scored = models.evaluate_author_model(spark, sf001, path)
    assert scored.count() > 0 and predicted.count() > 0

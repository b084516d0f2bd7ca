"""Author models: what they predict, when there is nobody to learn, and which one is published."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quill.ml import registry
from quill.ml.author_model import AuthorModel
from quill.operators import metrics
from quill.plans import feed, models
from quill.schemas import SENTIMENT_PREDICTORS
from quill.sources import tables


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def macro_f1(predictions):
    return metrics.macro_f1(metrics.class_metrics(predictions)).first().macro_f1


def test_refresh_publishes_only_a_better_model(spark, sf01, tmp_path):
    location = str(tmp_path / "models")
    weak, _ = models.train_and_save(spark, sf01, f"{location}/weak", max_iter=1)
    registry.publish(spark, location, weak)
    found = {r.model: r for r in models.refresh_author_model(spark, sf01, location, max_iter=15).collect()}
    assert found["retrained"].is_published and not found["published"].is_published
    assert found["retrained"].test_rows == found["published"].test_rows > 0
    better = registry.published(spark, location)
    assert better != weak

    # The same training again can only tie, which changes nothing.
    found = {r.model: r for r in models.refresh_author_model(spark, sf01, location, max_iter=15).collect()}
    assert found["published"].is_published and registry.published(spark, location) == better

    monitored = models.monitor_author_model(spark, sf01, location).collect()
    model = AuthorModel.load(spark, location)
    known = {(r.reviewerID, r.asin) for r in tables.review_records(spark, sf01).select("reviewerID", "asin").collect()}
    records = feed.parse_feed_lines(spark, sf01).join(
        tables.feed_lines(spark, sf01).select("file_name", "line_no", "file_time"), ["file_name", "line_no"]
    )
    first = {}
    for r in sorted(records.collect(), key=lambda r: (r.file_time, r.file_name, r.line_no)):
        if r.asin is not None and r.reviewerID in model.labels and (r.reviewerID, r.asin) not in known:
            first.setdefault((r.reviewerID, r.asin), r)
    by_day = Counter(r.file_time.date() for r in first.values())
    assert {r.arrival_day: r.reviews for r in monitored} == dict(by_day)

    # Each record on its own, as an anonymous text.
    rows = spark.createDataFrame(
        [(i, r.helpful, r.overall, r.reviewText) for i, r in enumerate(first.values())],
        "reviewid long, helpful array<long>, overall double, reviewText string",
    )
    predicted = model.predict(models.predictor_rows(rows, tables.lexicon(spark, sf01)), tables.stop_words(spark, sf01, "long"))
    right = defaultdict(int)
    for r in predicted.collect():
        record = list(first.values())[r.reviewid]
        right[record.file_time.date()] += r.prediction == record.reviewerID
    assert {r.arrival_day: r.correct for r in monitored} == dict(right)


def test_settings_with_one_vocabulary_share_their_training_rows(spark, sf0001, tmp_path, monkeypatch):
    rows = [
        (i, float(i % 2), f"author{i % 2}", "red apple" if i % 2 else "green pear", "train" if i % 5 else "test")
        for i in range(60)
    ]
    made = spark.createDataFrame(rows, "reviewid bigint, x double, label string, text string, split string")
    made = made.withColumns({c: F.col("x") for c in SENTIMENT_PREDICTORS}).drop("x").checkpoint()
    monkeypatch.setattr(models, "labelled_rows", lambda *_: made)
    sizes = []
    plain = models.training_set
    monkeypatch.setattr(
        models, "training_set", lambda *a, max_features: sizes.append(max_features) or plain(*a, max_features=max_features)
    )
    grid = [(0.01, 5, 3), (0.1, 5, 3), (0.01, 5, 2)]
    found = models.tune_author_model(spark, sf0001, grid, 2, str(tmp_path / "tuned")).collect()
    assert sorted(sizes) == [2, 2, 3, 3]
    assert [(*r[:3], r.macro_f1, r.best) for r in found] == [(*g, 1.0, i == 0) for i, g in enumerate(grid)]

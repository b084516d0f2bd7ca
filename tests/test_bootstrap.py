"""The interval of a gain against resampling row by row."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from quill.operators import bootstrap, metrics
from quill.plans import models

COLUMNS = "label string, old string, new string"


def plain_macro_f1(pairs):
    classes = {c for pair in pairs for c in pair}
    right = {c: sum(a == b == c for a, b in pairs) for c in classes}
    return sum(2 * right[c] / sum((a == c) + (b == c) for a, b in pairs) for c in classes) / len(classes)


def plain_gain(rows):
    return plain_macro_f1([(r[0], r[2]) for r in rows]) - plain_macro_f1([(r[0], r[1]) for r in rows])


@pytest.fixture(scope="module")
def rows():
    """Made-up predictions of two models, the second of which is right more often."""
    rng = random.Random(5)
    found = []
    for _ in range(150):
        label = rng.choice("aaaabbc")
        found.append((label, *[label if rng.random() < p else rng.choice("abcd") for p in (0.4, 0.6)]))
    return found


def test_interval_equals_that_of_plain_resampling(spark, rows):
    rng = random.Random(9)
    gains = [plain_gain(rng.choices(rows, k=len(rows))) for _ in range(10_000)]
    lower, upper = np.quantile(gains, [0.025, 0.975])
    found = bootstrap.gain_interval(spark.createDataFrame(rows, COLUMNS), "old", "new", 4000).first()
    assert found.test_rows == len(rows) and found.gain == pytest.approx(plain_gain(rows))
    assert abs(found.lower - lower) < 0.05 * (upper - lower) and abs(found.upper - upper) < 0.05 * (upper - lower)


def test_partitions_do_not_matter_and_equal_models_have_no_gain(spark, rows):
    data = spark.createDataFrame(rows, COLUMNS)
    found = [bootstrap.gain_interval(data.repartition(n), "old", "new").first() for n in (1, 7)]
    assert found[0] == found[1]
    assert bootstrap.gain_interval(data, "new", "new").first()[1:] == (0.0, 0.0, 0.0)
    assert bootstrap.gain_interval(data.limit(0), "old", "new").count() == 0


def test_the_models_predictions_are_saved(spark, tmp_path):
    data, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), str(tmp_path / "predictions")
    found = models.feature_gain_interval(spark, data, out=out, max_iter=10).first()
    saved = spark.read.parquet(out)
    score = {
        name: metrics.macro_f1(metrics.class_metrics(saved, prediction=name)).first().macro_f1
        for name in ("sentiment", "sentiment_tfidf")
    }
    assert found.test_rows == saved.count() == saved.select("reviewid").distinct().count() > 0
    assert found.gain == pytest.approx(score["sentiment_tfidf"] - score["sentiment"])
    assert found.lower < found.gain < found.upper

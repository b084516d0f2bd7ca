"""Physical-plan checks for the jobs whose shape matters at scale."""

from __future__ import annotations

from quill.plans import features, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_scores_in_row(spark, sf001):
    plan = _plan(features.review_features(spark, sf001))
    assert "Generate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_chosen_authors_are_broadcast(spark, sf001):
    plan = _plan(reviews.top_author_reviews(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in _plan(reviews.top_authors(spark, sf001))


def test_duplicate_check_does_not_shuffle_text(spark, sf001):
    plan = _plan(reviews.validate_review_records(spark, sf001))
    for line in plan.split("\n"):
        if "Exchange hashpartitioning" in line:
            assert "reviewText" not in line


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(reviews.author_counts(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("reviewText" not in s for s in scans)

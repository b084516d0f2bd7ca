"""Author selection, the two TF-IDFs, densifying, metrics and the split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quill.operators import authors, metrics, tfidf, training
from quill.plans import text


def test_top_authors_band_then_limit(spark):
    counts = {"a": 12, "b": 9, "c": 9, "d": 5, "e": 1}
    rows = [(a,) for a, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "reviewerId string")
    c = authors.author_counts(df)
    for k, want, total in [(1, ["b"], 9), (2, ["b", "c"], 18), (10, ["b", "c", "d"], 23)]:
        top = authors.top_authors(c, k=k, lo=5, hi=9).orderBy("rank").collect()
        assert [r.reviewerId for r in top] == want
        assert [r.rank for r in top] == list(range(1, len(want) + 1))
        assert authors.keep_top_authors(df, authors.top_authors(c, k=k, lo=5, hi=9)).count() == total


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(0, "apple apple banana"), (1, "apple cherry"), (2, "apple banana banana date"), (3, "the")],
        "reviewId bigint, text string",
    )


@pytest.fixture(scope="module")
def stops(spark):
    return spark.createDataFrame([("the",)], "word string")


def test_ratio_tfidf(spark, docs, stops):
    counts = tfidf.ratio_counts(docs, stops)
    w = {(r.reviewId, r.term): r.weight for r in tfidf.ratio_weights(counts, 4).collect()}
    assert w[(0, "apple")] == pytest.approx(0.0)
    assert w[(0, "banana")] == pytest.approx(0.095894, abs=1e-6)
    assert w[(1, "cherry")] == pytest.approx(0.346574, abs=1e-6)
    assert w[(2, "banana")] == pytest.approx(0.143841, abs=1e-6)
    assert w[(2, "date")] == pytest.approx(0.173287, abs=1e-6)
    assert not any(k[0] == 3 for k in w)
    # The exploded path (large stop-word lists) gives the same rows.
    slow = tfidf.ratio_weights(tfidf.ratio_counts(docs, stops, limit=0), 4)
    assert sorted(slow.collect()) == sorted(tfidf.ratio_weights(counts, 4).collect())


def test_threshold_and_densify(spark, docs, stops):
    vectors = tfidf.sparse_vectors(tfidf.ratio_weights(tfidf.ratio_counts(docs, stops), 4)).persist()
    names = tfidf.select_features(tfidf.qualifying_weights(vectors, 0.15))
    assert sorted(r.name for r in names.collect()) == ["tfidf_cherry", "tfidf_date"]
    dense = {r.reviewId: r.features for r in tfidf.densify(vectors, names).collect()}
    assert dense[0] == {"tfidf_cherry": 0.0, "tfidf_date": 0.0}
    assert dense[1]["tfidf_cherry"] == pytest.approx(0.346574, abs=1e-6)
    assert dense[2]["tfidf_date"] == pytest.approx(0.173287, abs=1e-6)
    lower = tfidf.select_features(tfidf.qualifying_weights(vectors, 0.1))
    assert sorted(r.name for r in lower.collect()) == ["tfidf_banana", "tfidf_cherry", "tfidf_date"]
    dense = {r.reviewId: r.features for r in tfidf.densify(vectors, lower).collect()}
    assert dense[0]["tfidf_banana"] == pytest.approx(0.095894, abs=1e-6)


def test_double_underscore_names_never_qualify(spark):
    v = spark.createDataFrame([(0, {"tfidf_a__b": 99.0, "tfidf__x": 99.0, "tfidf_ok": 99.0})],
                              "reviewId bigint, weights map<string,double>")
    assert [r.name for r in tfidf.qualifying_weights(v, 1.0).collect()] == ["tfidf_ok"]


def test_smooth_tfidf(spark, docs, stops):
    toks = tfidf.tokens(docs, stops, min_len=2)
    vocab = tfidf.fit_vocabulary(toks, max_features=3)
    assert [r.term for r in vocab.orderBy("rank").collect()] == ["apple", "banana", "cherry"]
    w = {r.reviewId: r.weights for r in tfidf.tfidf_smooth(docs, toks, tfidf.smooth_idf(vocab, 4)).collect()}
    want = {
        0: (0.850816, 0.525464, 0.0),
        1: (0.538029, 0.0, 0.842926),
        2: (0.375218, 0.926937, 0.0),
        3: (0.0, 0.0, 0.0),
    }
    for doc, values in want.items():
        got = (w[doc]["tfidf_apple"], w[doc]["tfidf_banana"], w[doc]["tfidf_cherry"])
        assert got == pytest.approx(values, abs=1e-6)
        norm = sum(x * x for x in w[doc].values())
        assert math.isclose(norm, 1.0, abs_tol=1e-9) or norm == 0.0


def test_metrics_are_macro_not_weighted(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "a"), ("c", "a")]
    p = spark.createDataFrame(pairs, "label string, prediction string")
    m = {r["class"]: r for r in metrics.class_metrics(p).collect()}
    assert m["a"].f1 == pytest.approx(0.571429, abs=1e-6)
    assert m["b"].f1 == pytest.approx(0.5)
    assert m["c"].f1 == 0.0 and m["c"].precision == 0.0
    s = metrics.macro_f1(metrics.class_metrics(p)).first()
    assert s.macro_f1 == pytest.approx(0.357143, abs=1e-6) and s.classes == 3
    assert sum(r["count"] for r in metrics.confusion_counts(p).collect()) == 6


def test_split_is_partition_independent(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "reviewid")
    a = training.train_test_split(df).collect()
    b = training.train_test_split(df.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    train = sum(1 for r in a if r.split == "train")
    assert 0.65 < train / 2000 < 0.75
    assert {r.split for r in a} == {"train", "test"}


def test_split_matches_md5_rule(spark):
    import hashlib

    df = spark.range(0, 300).withColumnRenamed("id", "reviewid")
    got = {r.reviewid: r.split for r in training.train_test_split(df).collect()}
    for i in range(300):
        want = "train" if hashlib.md5(f"42:{i}".encode()).hexdigest()[:4] < "b333" else "test"
        assert got[i] == want


def test_terms_stay_with_their_review(spark):
    """Only whole texts are dealt out; neither weighting terms nor gathering them shuffles again."""
    docs = spark.createDataFrame([(i, f"word other{i % 3} w{i} word") for i in range(20)], "reviewId long, text string")
    counts = tfidf.ratio_counts(docs, spark.createDataFrame([("a",)], "word string"))
    frequencies = tfidf.doc_frequencies(counts)
    vectors = tfidf.sparse_vectors(tfidf.ratio_weights(counts, 20, frequencies=frequencies))
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    stored = tfidf.sparse_vectors(tfidf.ratio_weights(counts, 20))
    assert sorted(map(str, vectors.collect())) == sorted(map(str, stored.collect()))


def test_many_terms_are_joined_without_a_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word other{i % 3} w{i} word") for i in range(20)], "reviewId long, text string")
    counts = tfidf.ratio_counts(docs, spark.createDataFrame([("a",)], "word string"))
    few = sorted(tfidf.ratio_weights(counts, 20).collect())
    monkeypatch.setattr("quill.operators.lookup.BROADCAST_ROWS", 1)
    assert sorted(tfidf.ratio_weights(counts, 20).collect()) == few


def test_texts_that_cannot_qualify_are_left_out(spark, stops):
    """In 100 documents a term weighs at most ln(50), about 3.9, times its share of the tokens."""
    texts = ["rare", "the rare", "rare rare rare word", "rare rare word", "one two three four", "the", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = rows.select(tfidf.text_if_qualifying(F.col("text"), stops, 100, 2.8).alias("t")).where("t is not null")
    assert [r.t for r in kept.collect()] == ["rare", "the rare", "rare rare rare word"]


@pytest.mark.parametrize("threshold", [0.3, 1.5, 4.0])
def test_qualifying_weights_are_those_of_all_weights(spark, sf0001, threshold):
    weights = text.tfidf_ratio(spark, sf0001).select("reviewId", tfidf.feature_name(F.col("term")).alias("name"), "weight")
    want = tfidf.qualifying(weights, threshold)
    got = text.qualifying_weights(spark, sf0001, threshold)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dense_rows_are_those_of_the_stored_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "dense")
    found = text.dense_tfidf_table(spark, sf0001, 1.5, out)
    assert found.inputFiles() and all(out in f for f in found.inputFiles())
    stored = {r.reviewId: r.asDict() for r in spark.read.parquet(out).collect()}
    rows = found.collect()
    assert len(rows) == len(stored) and len(rows[0].features) > 1
    assert all({"reviewId": r.reviewId, **r.features} == stored[r.reviewId] for r in rows)

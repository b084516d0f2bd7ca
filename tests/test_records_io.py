"""Numbering, cleaning, sketches, feed parsing and file round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quill.operators import constraints, feed, numbering, records, sketches
from quill.plans import features, reviews, text
from quill.schemas import NUMBERED_REVIEW
from quill.sources import jsonl, sparse


def test_ids_are_dense_in_dump_order(spark, odd):
    recs = spark.read.parquet(f"{odd}/review_records.parquet")
    numbered = numbering.assign_ids(recs.repartition(5)).select("reviewId", "src_file", "src_line")
    rows = numbered.collect()
    ids = sorted(r.reviewId for r in rows)
    assert ids == list(range(len(rows)))
    ordered = sorted(rows, key=lambda r: r.reviewId)
    keys = [(r.src_file, r.src_line) for r in ordered]
    assert keys == sorted(keys)


def test_dedupe_keeps_last_version(spark):
    rows = [
        ("r1", "p", None, [1, 2], "old", 3.0, None, 1, None, "a.json", 1),
        ("r1", "p", None, [5, 6], "new", 4.0, None, 1, None, "b.json", 1),
        ("r1 ", "p", None, [1, 2], "other key", 4.0, None, 1, None, "a.json", 2),
        (None, "p", None, [1, 2], "no author", 4.0, None, 1, None, "a.json", 3),
    ]
    schema = (
        "reviewerID string, asin string, reviewerName string, helpful array<bigint>, reviewText string, "
        "overall double, summary string, unixReviewTime bigint, reviewTime string, src_file string, src_line bigint"
    )
    out = {(r.reviewerID, r.asin): r.reviewText for r in records.dedupe_records(spark.createDataFrame(rows, schema)).collect()}
    assert out == {("r1", "p"): "new", ("r1 ", "p"): "other key"}


def test_heavy_hitter_bounds(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/review_records.parquet").where(F.col("reviewerID").isNotNull())
    n = recs.count()
    exact = {r.reviewerID: r["count"] for r in recs.groupBy("reviewerID").count().collect()}
    for s in (0.001, 0.01, 0.05):
        got = {r.item: r.approx_count for r in sketches.heavy_hitters(recs.repartition(6), F.array("reviewerID"), s).collect()}
        for key, c in exact.items():
            if c >= s * n:
                assert key in got
            if c < 0.5 * s * n:
                assert key not in got
        for key, est in got.items():
            assert abs(est - exact[key]) <= 0.1 * s * n


def test_approx_distinct_within_bound(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/review_records.parquet")
    exact = recs.where(F.col("reviewerID").isNotNull()).select("reviewerID").distinct().count()
    est = sketches.approx_distinct(recs, "reviewerID").first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_jsonl_roundtrip_keeps_nulls(spark, odd):
    out = tempfile.mkdtemp(prefix="quill-jsonl-")
    numbered = reviews.numbered(spark, odd)
    jsonl.write_jsonl(numbered, out + "/n")
    back = jsonl.read_jsonl(spark, out + "/n", NUMBERED_REVIEW)
    assert sorted(back.collect()) == sorted(numbered.collect())
    part = [f for f in os.listdir(out + "/n") if f.endswith(".json")][0]
    with open(f"{out}/n/{part}", encoding="utf-8") as fh:
        first = json.loads(fh.readline())
    assert set(first) == {"reviewId", "reviewerId", "helpful", "reviewText", "stars"}


def test_jsonl_bad_line_fails(spark):
    d = tempfile.mkdtemp(prefix="quill-bad-")
    with open(f"{d}/x.json", "w") as fh:
        fh.write('{"reviewId": 1}\n{not json\n')
    with pytest.raises(Exception):
        jsonl.read_jsonl(spark, d, NUMBERED_REVIEW).collect()


def test_sparse_roundtrip(spark, sf0001):
    vectors = text.sparse_vectors(spark, sf0001)
    out = tempfile.mkdtemp(prefix="quill-sparse-") + "/v"
    sparse.write_sparse_vectors(vectors, out)
    back = sparse.read_sparse_vectors(spark, out)
    a = {r.reviewId: r.weights for r in vectors.collect()}
    b = {r.reviewId: r.weights for r in back.collect()}
    assert a == b


def test_sparse_line_without_tab_fails(spark):
    d = tempfile.mkdtemp(prefix="quill-sparse-bad-")
    with open(f"{d}/part-0", "w") as fh:
        fh.write('1\t{"tfidf_a": 0.5}\n2 {"tfidf_b": 1.0}\n')
    with pytest.raises(Exception):
        sparse.read_sparse_vectors(spark, d).collect()


# Feed lines below are invented for the test.
FEED = [
    '{"reviewerID": "A", "asin": "P1", "helpful": [1, 2], "reviewText": "ok", "overall": 5.0}',
    '\ufeff{"reviewerID": "B", "asin": "P2", "helpful": [0, 0], "reviewText": "", "overall": 4, "extra": 1}\r',
    '{"reviewerID": "C", "asin": "P3", "helpful": [0, 0], "reviewText": "x", "overall": "5.0"}',
    '{"reviewerId": "D", "asin": "P4", "helpful": [0, 0], "reviewText": "x", "overall": 5.0}',
    '{"reviewerID": "E", "asin": "P5", "helpful": "[0, 0]", "reviewText": "x", "overall": 5.0}',
    '{"reviewerID": "F", "asin": "P6", "helpful": [0, 0], "overall": 5.0}',
    '[{"reviewerID": "G"}]',
    '{"reviewerID": "H", "asin": "P8", "helpful": [0',
    "   ",
    "",
    '{"reviewerID": "I", "asin": 7, "helpful": [1, 2], "reviewText": "caf\\u00e9", "overall": 2.0, "unixReviewTime": "x"}',
]


def test_feed_parse_and_quarantine(spark):
    rows = [("feed/2014-08-01/part-000000.jsonl", i + 1, None, line) for i, line in enumerate(FEED)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, file_time timestamp, line string")
    good = {r.line_no: r for r in feed.parse_feed_lines(lines).collect()}
    bad = {r.line_no: r.reason for r in feed.quarantine_feed_lines(lines).collect()}
    assert set(good) | set(bad) == set(range(1, len(FEED) + 1))
    assert not set(good) & set(bad)
    assert sorted(good) == [1, 2, 11]
    assert good[2].overall == 4.0 and good[2].reviewText == ""
    assert good[11].asin is None and good[11].unixReviewTime is None and good[11].reviewText == "café"
    assert bad == {3: "bad_type", 4: "missing_field", 5: "bad_type", 6: "missing_field",
                   7: "not_json", 8: "not_json", 9: "not_json", 10: "not_json"}


def test_merge_feed_is_idempotent(spark, sf001):
    from quill.plans import feed as feed_plans
    from quill.sources import tables

    merged = feed_plans.merged_reviews(spark, sf001).persist()
    lines = tables.feed_lines(spark, sf001)
    good = feed.classify_feed_lines(lines).where(F.col("reason").isNull())
    again = feed.merge_feed(merged, good)
    assert sorted(again.collect()) == sorted(merged.collect())
    assert merged.groupBy("reviewerID", "asin").count().where("count > 1").count() == 0


def test_feature_file_loads_without_rejects(spark, sf0001):
    d = tempfile.mkdtemp(prefix="quill-feat-")
    feats = features.extract_review_features(spark, sf0001, out=d + "/features")
    table = features.load_feature_table(spark, sf0001, feature_file=d + "/features", table=d + "/table")
    assert sorted(table.collect()) == sorted(feats.collect())
    assert spark.read.parquet(d + "/table-violations").count() == 0


def test_validation_by_position_equals_full_comparison(spark, odd):
    recs = spark.read.parquet(f"{odd}/review_records.parquet")
    by_position = sorted(records.validate_records(recs).collect())
    by_columns = sorted(records.validate_records(recs, position=None).collect())
    assert by_position == by_columns


def test_ids_across_many_files_in_any_order(spark):
    import random

    rows = [(f"f{f:04d}.json", line) for f in range(300) for line in range(1, f % 7 + 2)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "src_file string, src_line bigint").repartition(13)
    out = sorted(numbering.assign_ids(df).collect(), key=lambda r: r.reviewId)
    assert [r.reviewId for r in out] == list(range(len(rows)))
    assert [(r.src_file, r.src_line) for r in out] == sorted(rows)


def _write_dump(folder, files):
    # Invented review lines for the test.
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_raw_dump_numbering(spark):
    from quill.sources.dump import read_dump

    d = tempfile.mkdtemp(prefix="quill-dump-")
    line = '{{"reviewerID": "R{0}", "asin": "P", "helpful": [1, 2], "reviewText": "t{0}", "overall": 5.0}}'
    _write_dump(d, {
        "reviews-000001.json": [line.format(i) for i in range(3, 6)],
        "reviews-000000.json": [line.format(i) for i in range(0, 3)],
    })
    recs = read_dump(spark, d)
    assert sorted((r.src_file, r.src_line) for r in recs.collect()) == [
        ("reviews-000000.json", 1), ("reviews-000000.json", 2), ("reviews-000000.json", 3),
        ("reviews-000001.json", 1), ("reviews-000001.json", 2), ("reviews-000001.json", 3),
    ]
    numbered = records.number_reviews(recs).orderBy("reviewId").collect()
    assert [r.reviewerId for r in numbered] == [f"R{i}" for i in range(6)]
    assert [r.reviewId for r in numbered] == list(range(6))
    assert numbered[0].stars == 5.0 and numbered[0].helpful == [1, 2]


def test_raw_dump_bad_line_fails(spark):
    from quill.sources.dump import read_dump

    d = tempfile.mkdtemp(prefix="quill-dump-bad-")
    _write_dump(d, {"reviews-000000.json": ['{"reviewerID": "R1", "overall": 5.0}', '{"reviewerID": "R2", "ove']})
    with pytest.raises(Exception):
        read_dump(spark, d).collect()


def test_feed_lateness(spark):
    import datetime as dt

    t0 = dt.datetime(2014, 8, 3, 2, 0)
    day = 86400
    base = int(dt.datetime(2014, 8, 3).timestamp())
    # Invented feed lines: one on time, one written 400 days earlier, one bad,
    # and a file that arrives two days after its named date.
    good = '{{"reviewerID": "A", "helpful": [0, 0], "reviewText": "x", "overall": 5.0, "unixReviewTime": {}}}'
    rows = [
        ("feed/2014-08-03/part-000000.jsonl", 1, t0, good.format(base - day)),
        ("feed/2014-08-03/part-000000.jsonl", 2, t0, good.format(base - 400 * day)),
        ("feed/2014-08-03/part-000000.jsonl", 3, t0, "{broken"),
        ("feed/2014-08-03/part-000001.jsonl", 1, t0 + dt.timedelta(days=2), good.format(base)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, file_time timestamp, line string")
    r = feed.lateness_report(feed.classify_feed_lines(lines)).first()
    assert (r.files, r.reviews, r.late_reviews, r.late_files) == (2, 3, 1, 1)
    assert r.max_late_days == 400


def test_ids_when_files_span_many_blocks(spark):
    rows = [(f"f{f}.json", line) for f in range(3) for line in range(1, 101 + f)] + [("f1.json", 50)]
    df = spark.createDataFrame(rows, "src_file string, src_line bigint").repartition(5)
    out = sorted(numbering.assign_ids(df, lines_per_block=7).collect(), key=lambda r: r.reviewId)
    assert [r.reviewId for r in out] == list(range(len(rows)))
    assert [(r.src_file, r.src_line) for r in out] == sorted(rows)


def test_raw_dump_lines_across_splits_and_folders(spark):
    from quill.sources.dump import dump_lines

    d = tempfile.mkdtemp(prefix="quill-dump-splits-")
    # Invented lines; both folders hold a file of the same name.
    files = {f"{x}/part-0.json": [f"{x}{i}" * (i % 9) for i in range(400)] for x in "ab"}
    for x in "ab":
        os.mkdir(f"{d}/{x}")
    _write_dump(d, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        for path in (d, f"{d}/*/part-*.json"):
            got = sorted((r.src_file, r.src_line, r.line) for r in dump_lines(spark, path).collect())
            assert got == [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_author_shares_equal_their_definition(spark):
    import numpy as np

    from quill.operators.training import author_shares
    from quill.schemas import SENTIMENT_PREDICTORS

    # Invented rows of three authors; 'stars' has one value throughout.
    rng = np.random.default_rng(3)
    authors = ["a"] * 5 + ["b"] * 9 + ["c"] * 2
    values = {c: rng.normal(size=16) for c in SENTIMENT_PREDICTORS} | {"stars": np.full(16, 0.1)}
    words = rng.random(16)
    rows = [
        (a, *[float(values[c][i]) for c in SENTIMENT_PREDICTORS], {"tfidf_x": float(words[i])})
        for i, a in enumerate(authors)
    ]
    columns = ", ".join(f"{c} double" for c in SENTIMENT_PREDICTORS)
    df = spark.createDataFrame(rows, f"reviewerid string, {columns}, tfidf map<string,double>").repartition(4)
    got = {r.feature: r.author_share for r in author_shares(df).collect()}
    assert got.keys() == {*SENTIMENT_PREDICTORS, "tfidf_x"}
    assert got["stars"] == 0.0
    for name, x in (values | {"tfidf_x": words}).items():
        if name != "stars":
            groups = [x[[i for i, b in enumerate(authors) if b == a]] for a in "abc"]
            between = sum(len(g) * (g.mean() - x.mean()) ** 2 for g in groups)
            assert got[name] == pytest.approx(between / ((x - x.mean()) ** 2).sum())
    alone = author_shares(df.where("reviewerid = 'a'")).collect()
    assert len(alone) == 11 and all(r.author_share == 0.0 for r in alone)


def test_style_drift_is_the_same_with_a_joined_lexicon(spark, sf001, monkeypatch):
    from quill.operators import sentiment

    def rows():
        found = features.author_style_drift(spark, sf001).collect()
        return sorted([round(x, 9) if isinstance(x, float) else x for x in r] for r in found)

    embedded = rows()
    monkeypatch.setattr(sentiment, "load_lexicon", lambda *_: None)
    assert embedded and rows() == embedded


def test_sparse_vector_lines_are_parsed_once(spark, tmp_path):
    (tmp_path / "part").write_text('7\t{"tfidf_a":0.5}\n')
    back = sparse.read_sparse_vectors(spark, str(tmp_path))
    assert back._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [(r.reviewId, r.weights) for r in back.collect()] == [(7, {"tfidf_a": 0.5})]


def test_loaded_rows_are_read_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = [(1, "a"), (2, "b"), (2, "c"), (3, None), (None, "d"), (None, "e"), (4, "f")]
    spark.createDataFrame(rows, "id int, name string").write.json(path)
    good, bad = constraints.split_valid(jsonl.read_jsonl(spark, path, "id int, name string"), "id", ["id", "name"])
    assert sorted(map(tuple, good.collect())) == [(1, "a"), (4, "f")]
    assert sorted((r.name, r.reason) for r in bad.where("name is not null").collect()) == [
        ("b", "duplicate_key"), ("c", "duplicate_key"), ("d", "null_id"), ("e", "null_id")
    ]
    assert bad.where("name is null").first().reason == "null_name"
    for df in (good, bad):
        assert df._jdf.queryExecution().optimizedPlan().toString().count(" json") == 1

"""Stored term statistics against counting the merged reviews again."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quill.functions.text import normalize_text
from quill.operators.corpus_terms import count_words
from quill.plans import feed
from quill.sources import tables


def recounted(spark, data_dir):
    """{(reviewerID, asin, term): (count, doc_length, doc_freq, weight)} in plain Python."""
    stops = {r.word for r in tables.stop_words(spark, data_dir, "short").collect()}
    merged = feed.upsert_reviews_from_feed(spark, data_dir)
    texts = merged.select("reviewerID", "asin", normalize_text(F.col("reviewText")).alias("text")).collect()
    docs = {(r.reviewerID, r.asin): Counter(w for w in re.findall(r"[a-z0-9_]+", r.text) if w not in stops) for r in texts}
    frequency = Counter(w for words in docs.values() for w in words)
    return {
        (*key, w): (n, words.total(), frequency[w], n / words.total() * math.log(len(docs) / (frequency[w] + 1)))
        for key, words in docs.items()
        for w, n in words.items()
    }


def found(rows):
    return {tuple(r[:3]): (*r[3:6], pytest.approx(r[6], abs=1e-12)) for r in rows.collect()}


def test_words_are_counted_inside_the_row(spark):
    rows = spark.createDataFrame([(["a", "a", "b", "c", "c", "c"],), ([],), (["x"],)], "words array<string>")
    got = [[tuple(e) for e in r[0]] for r in count_words(rows, "words", "terms").select("terms").collect()]
    assert got == [[("a", 2), ("b", 1), ("c", 3)], [], [("x", 1)]]


def test_deliveries_one_by_one_equal_a_full_recount(spark, sf0001, tmp_path):
    lines = tables.feed_lines(spark, sf0001).cache()
    times = [r[0] for r in lines.select("file_time").distinct().orderBy("file_time").collect()]
    third = len(times) // 3
    parts = [
        lines.where(F.col("file_time") < times[third]),
        lines.where(F.col("file_time").between(times[third], times[2 * third])),
        lines.where(F.col("file_time") > times[2 * third]),
    ]
    stored = None
    # The second delivery comes twice, and the last one's data are gone in the end.
    for i, part in enumerate([parts[0], parts[1], parts[1], parts[2], lines.limit(0)]):
        folder = tmp_path / f"delivery-{i}"
        part.write.parquet(str(folder / "feed_lines.parquet"))
        for name in ("review_records", "stop_words"):
            (folder / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
        out = str(tmp_path / f"terms-{i}")
        rows = feed.refresh_corpus_tfidf(spark, str(folder), out, stored)
        stored = out
    expected = recounted(spark, sf0001)
    assert len(expected) > 1000
    assert rows.count() == len(expected) and found(rows) == expected
    assert found(feed.refresh_corpus_tfidf(spark, sf0001)) == expected


def test_odd_rows_are_counted_too(spark, odd):
    assert found(feed.refresh_corpus_tfidf(spark, odd)) == recounted(spark, odd)

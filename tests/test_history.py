"""The history of reviews against folding states one by one."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest

from quill.operators import history
from quill.plans import feed as jobs
from quill.schemas import RAW_REVIEW, RAW_REVIEW_FIELDS
from quill.sources import tables
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

START = datetime(2014, 7, 24, tzinfo=UTC)
FEED = StructType([*RAW_REVIEW.fields]).add("file_time", TimestampType()).add("file_name", StringType()).add("line_no", LongType())
DUMP = StructType([*RAW_REVIEW.fields]).add("src_file", StringType()).add("src_line", LongType())


def state(rng, *place):
    """A made-up state of one of a few reviews, with few different contents."""
    fields = {
        "reviewerID": rng.choice(["A", "a", "B ", None]), "asin": rng.choice(["1", "2", None]), "reviewerName": None,
        "helpful": rng.choice([[0, 0], [1, 2], None]), "reviewText": rng.choice(["good", "good ", None]),
        "overall": 5.0, "summary": "s", "unixReviewTime": 1, "reviewTime": "t",
    }
    return (*[fields[f.name] for f in RAW_REVIEW.fields], *place)


def folded(dump, feed):
    """(fields, version, valid_from, valid_to, is_current) of every version, in plain Python."""
    names = [f.name for f in RAW_REVIEW.fields]
    at = [names.index(k) for k in history.KEY]
    states = {(*[r[i] for i in at], 0, START, *r[9:]): r[:9] for r in dump}
    states |= {(*[r[i] for i in at], 1, *r[9:]): r[:9] for r in feed}
    known = sorted((k, v) for k, v in states.items() if None not in k[:2])
    for _, group in groupby(known, key=lambda s: s[0][:2]):
        found = []
        for key, fields in group:
            if not found or found[-1][0] != fields:
                found.append((fields, key[3] if key[2] else None))
        for i, (fields, begin) in enumerate(found, 1):
            last = i == len(found)
            yield fields, i, begin, None if last else found[i][1], last


def rows(found):
    return sorted(
        ((tuple(r[f.name] for f in RAW_REVIEW.fields), r.version, utc(r.valid_from), utc(r.valid_to), r.is_current) for r in found.collect()),
        key=str,
    )


def utc(time):
    return time and time.astimezone(UTC)


@pytest.fixture(scope="module")
def arrivals():
    rng = random.Random(2)
    dump = [state(rng, f"part-{i // 20}", i % 20) for i in range(60)]
    feed = [state(rng, START + timedelta(days=i // 15), f"f{i // 15}", i % 15) for i in range(120)]
    return dump + dump[:7], feed


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [0, 1, 1, 2, 3, 3], [3, 1, 0, 2], [2, 2, 3, 0, 1, 2]])
def test_deliveries_give_the_same_history_in_any_order(spark, arrivals, order):
    dump, feed = arrivals
    stored = history.merge(None, history.dump_states(spark.createDataFrame(dump, DUMP)))
    for part in order:
        delivery = spark.createDataFrame(feed[part * 30 : part * 30 + 30], FEED)
        stored = history.merge(stored, history.feed_states(delivery)).checkpoint()
    assert rows(history.versions(stored)) == sorted(folded(dump, feed), key=str)


def test_reviews_of_an_earlier_time_come_back(spark, arrivals):
    dump, feed = arrivals
    states = history.dump_states(spark.createDataFrame(dump, DUMP)).unionByName(history.feed_states(spark.createDataFrame(feed, FEED)))
    found = history.versions(history.merge(None, states)).cache()
    for days in (-1, 3, 99):
        time = START + timedelta(days=days)
        expected = [v[0] for v in folded(dump, [f for f in feed if f[9] <= time]) if v[4]]
        got = [tuple(r[f.name] for f in RAW_REVIEW.fields) for r in history.as_of(found, time).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_versions_outlive_their_delivery(spark, sf0001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    before = jobs.review_version_history(spark, sf0001, first)
    current = before.where("is_current").select(*RAW_REVIEW_FIELDS)
    merged = jobs.upsert_reviews_from_feed(spark, sf0001).select(*RAW_REVIEW_FIELDS).where("asin is not null")
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0

    tables.feed_lines(spark, sf0001).limit(0).write.parquet(str(tmp_path / "data/feed_lines.parquet"))
    after = jobs.review_version_history(spark, str(tmp_path / "data"), second, stored_table=first)
    assert before.where("version > 1").count() > 0
    assert after.exceptAll(before).count() == before.exceptAll(after).count() == 0

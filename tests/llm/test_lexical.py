"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quill.llm import jobs, lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(docs, items, k):
    def terms(text):
        return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))

    counted = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, query in wanted.items():
        scores = []
        for doc, counts in counted:
            m = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in query & counts.keys()
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc, -score


def rows(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.mark.parametrize("query_text", [10_000, 300])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_text):
    monkeypatch.setattr(lexical, "SEGMENT", 37)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["É", "é", "Straße", "中文", "a_b"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(600)]
    docs += [(i + 600, docs[i][1].upper()) for i in range(30)] + [(5000, text(20_000)), (7, docs[7][1]), (7, docs[7][1])]
    docs += [(None, docs[3][1]), (9000, None), (9001, ""), (9002, " .;_")]
    items = [(i, text(rng.choice([1, 8, 150]))) for i in range(25)]
    items += [(3, text(4)), (4, items[4][1]), (None, "w1 w2"), (50, None), (51, ""), (52, "unheard"), (-1, docs[0][1])]
    found = lexical.top_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as rank", "0 as terms").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id"),
        query_text=query_text,
    )
    assert rows(found) == sorted(brute_force(docs, items, 10), key=str)


def test_later_masks_are_left_out(spark, monkeypatch):
    scored = []
    score = lexical.Segment.scores
    monkeypatch.setattr(lexical.Segment, "scores", lambda *a: scored.append(len(a[2])) or score(*a))
    docs = [(i, "the of" + " rare" * (i % 50 == 0)) for i in range(5000)]
    counted = lexical.term_counts(spark.createDataFrame(docs, "doc_id long, text string"), {b"rare": 0, b"the": 1})
    batch = counted.toArrow().combine_chunks().to_batches()[0]
    best = []
    lexical.Segment(batch, lexical.np.array([3900, 1]), 5000, 10_100).search(lexical.np.array([0, 1]), 10, best)
    assert sorted(-d for _, d in best) == list(range(0, 500, 50))
    assert sum(scored) == 100


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.top_documents(docs.limit(0), items).count() == 0
    assert lexical.top_documents(docs, items.limit(0)).count() == 0


def test_job_equals_scoring_every_document(spark, sf0001):
    docs, items = (jobs.read(spark, sf0001, name) for name in ("documents", "benchmark"))
    expected = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)
    assert rows(jobs.benchmark_search(spark, sf0001)) == sorted(expected, key=str)

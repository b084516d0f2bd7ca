"""Whole-table checks against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from quill.plans import features, feed

from .conftest import data_root

WS = " \t\n\x0b\x0c\r"
NEGATIONS = {"no", "not", "never"}


def _lower(text: str) -> str:
    return text.replace("İ", "i").lower()


def _lexicon(path):
    entries: dict[str, list] = {}
    for row in pq.read_table(path).to_pylist():
        word = _lower(row["word"].strip(WS))
        if not word:
            continue
        entries.setdefault(word, []).append(row)

    def mean(rows, key):
        vals = [r[key] for r in rows if r[key] is not None]
        return sum(vals) / len(vals) if vals else None

    out = {}
    for word, rows in entries.items():
        subj = mean(rows, "subjectivity")
        out[word] = (mean(rows, "polarity"), 0.0 if subj is None else subj, mean(rows, "intensity"))
    return out


def _sentences(text):
    pieces = re.split(r"[.!?]+(?:[ \t\n\x0b\x0c\r]+|\Z)", text or "")
    kept = [p.strip(WS) for p in pieces]
    kept = [p for p in kept if p]
    return kept or [""]


def _is_neg(token):
    return token is not None and (token in NEGATIONS or token.endswith("n't"))


def _score(sentence, lex):
    toks = re.findall(r"[a-z0-9_']+", _lower(sentence))
    hits = []
    for i, t in enumerate(toks):
        entry = lex.get(t)
        if entry is None or entry[0] is None:
            continue
        p, s = entry[0], entry[1]
        prev = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        k = lex.get(prev, (None, None, None))[2] if prev is not None else None
        if k is not None:
            p = min(max(p * k, -1.0), 1.0)
            s = min(max(s * k, 0.0), 1.0)
        if _is_neg(prev) or (k is not None and _is_neg(prev2)):
            p = p * -0.5
        hits.append((p, s))
    if not hits:
        return 0.0, 0.0
    return sum(h[0] for h in hits) / len(hits), sum(h[1] for h in hits) / len(hits)


def _summary(text, lex):
    scores = [_score(s, lex) for s in _sentences(text)]
    pol = [p for p, _ in scores]
    sub = [s for _, s in scores]
    acc = 0.0
    for x in pol:
        if abs(x) - abs(acc) > 1e-5:
            acc = x
    return {
        "min_polarity": min(pol), "max_polarity": max(pol), "avg_polarity": sum(pol) / len(pol),
        "min_subjectivity": min(sub), "max_subjectivity": max(sub), "avg_subjectivity": sum(sub) / len(sub),
        "max_min_or_max_polarity": acc, "magnitude_polarity": abs(acc),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_features_match_plain_python(spark, folder):
    d = os.path.join(data_root(), folder)
    lex = _lexicon(f"{d}/lexicon.parquet")
    recs = pq.read_table(f"{d}/review_records.parquet").to_pylist()
    recs.sort(key=lambda r: (r["src_file"], r["src_line"]))
    want = {}
    for i, r in enumerate(recs):
        h = r["helpful"]
        if r["reviewerID"] is None or r["overall"] is None or h is None or len(h) < 2:
            continue
        row = _summary(r["reviewText"], lex)
        row["helpfulRate"] = 0.0 if h[1] == 0 else h[0] / h[1]
        row["stars"] = int(r["overall"])
        row["reviewerId"] = r["reviewerID"]
        want[i] = row
    got = {r.reviewId: r.asDict() for r in features.review_features(spark, d).collect()}
    assert set(got) == set(want)
    for rid, row in want.items():
        for key, value in row.items():
            if isinstance(value, float):
                assert math.isclose(got[rid][key], value, rel_tol=1e-12, abs_tol=1e-12), (rid, key)
            else:
                assert got[rid][key] == value, (rid, key)


def _classify(line: str):
    text = line[1:] if line.startswith("\ufeff") else line
    text = text.strip(WS)
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for key in ("reviewerID", "reviewText", "overall", "helpful"):
        if obj.get(key) is None:
            return "missing_field"
    ok = (
        isinstance(obj["reviewerID"], str)
        and isinstance(obj["reviewText"], str)
        and isinstance(obj["overall"], (int, float)) and not isinstance(obj["overall"], bool)
        and isinstance(obj["helpful"], list)
        and all(isinstance(x, int) and not isinstance(x, bool) for x in obj["helpful"])
    )
    return None if ok else "bad_type"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_feed_classification_matches_python_json(spark, folder):
    d = os.path.join(data_root(), folder)
    lines = pq.read_table(f"{d}/feed_lines.parquet").to_pylist()
    want = {(r["file_name"], r["line_no"]): _classify(r["line"]) for r in lines}
    good = {(r.file_name, r.line_no) for r in feed.parse_feed_lines(spark, d).collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in feed.quarantine_feed_lines(spark, d).collect()}
    assert good == {k for k, v in want.items() if v is None}
    assert bad == {k: v for k, v in want.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_merge_matches_plain_python(spark, folder):
    d = os.path.join(data_root(), folder)
    latest: dict = {}
    for r in pq.read_table(f"{d}/review_records.parquet").to_pylist():
        if r["reviewerID"] is None:
            continue
        key = (r["reviewerID"], r["asin"])
        version = (0, r["src_file"], r["src_line"])
        if key not in latest or version > latest[key][0]:
            latest[key] = (version, "dump", r["reviewText"])
    for r in pq.read_table(f"{d}/feed_lines.parquet").to_pylist():
        if _classify(r["line"]) is not None:
            continue
        text = r["line"][1:] if r["line"].startswith("\ufeff") else r["line"]
        obj = json.loads(text.strip(WS))
        asin = obj.get("asin") if isinstance(obj.get("asin"), str) else None
        if asin is None:
            continue
        key = (obj["reviewerID"], asin)
        version = (1, r["file_time"], r["file_name"], r["line_no"])
        if key not in latest or version > latest[key][0]:
            latest[key] = (version, "feed", obj["reviewText"])
    got = {(r.reviewerID, r.asin): (r.origin, r.reviewText) for r in feed.merged_reviews(spark, d).collect()}
    assert got == {k: (v[1], v[2]) for k, v in latest.items()}

"""Learnt polarities against the lexicon, and against sums in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quill.operators import sentiment, word_polarity
from quill.plans import features
from quill.sources import tables

# Made-up reviews, lexicon words among others.
TEXTS = ["Great and solid. Awful wobbly leg!", "great SOLID\nsolid frame? bad wobbly", None, "", "good solid, bad frame", "Great. bad"]
LEXICON = {"great": 0.8, "good": 0.7, "bad": -0.7, "awful": -1.0, "solid": 0.1}


def learnt(spark, texts, scores):
    rows = [(w, None, p, None, None) for w, p in scores.items()]
    lexicon = spark.createDataFrame(rows, "word string, pos string, polarity double, subjectivity double, intensity double")
    data = spark.createDataFrame([(t,) for t in texts], "reviewText string")
    found = word_polarity.learn(data, sentiment.load_lexicon(lexicon), 1).collect()
    return {r.word: (r.reviews, r.polarity) for r in found}


def plain(texts, scores):
    reviews, sentences = defaultdict(set), []
    for i, text in enumerate(texts):
        for part in re.split(r"[.!?\r\n]+", (text or "").lower()):
            words = set(re.findall(r"[a-z0-9_']+", part))
            sentences.append(words)
            for w in words:
                reviews[w].add(i)
    for word in reviews:
        others = {w: p for w, p in scores.items() if w != word}
        share = []
        for sign in (1, -1):
            value = [sum(max(sign * others.get(w, 0), 0) for w in words) for words in sentences]
            held = sum(v for v, words in zip(value, sentences, strict=True) if word in words)
            share.append(held / sum(value) if sum(value) else 0)
        yield word, (len(reviews[word]), pytest.approx((share[0] - share[1]) / sum(share) if sum(share) else 0))


def test_polarities_equal_plain_sums(spark):
    found = learnt(spark, TEXTS, LEXICON)
    assert found == dict(plain(TEXTS, LEXICON))
    assert found["solid"][1] > 0 > found["wobbly"][1]


def test_case_and_a_words_own_score_play_no_part(spark):
    found = learnt(spark, TEXTS, LEXICON)
    assert learnt(spark, [t and t.upper() for t in TEXTS], LEXICON) == found
    for word, score in LEXICON.items():
        assert learnt(spark, TEXTS, LEXICON | {word: -score})[word] == found[word]
    assert {p for _, p in learnt(spark, TEXTS, {}).values()} == {0.0}
    assert learnt(spark, [], LEXICON) == {}


def test_learnt_signs_agree_with_the_lexicon(spark, sf001, tmp_path):
    out = str(tmp_path / "lexicon")
    found = features.learn_sentiment_words(spark, sf001, out=out)
    for sign in (1, -1):
        known = found.where(F.col("lexicon_polarity") * sign > 0)
        assert known.where(F.col("polarity") * sign > 0).count() >= 0.9 * known.count() > 20
    given, extended = tables.lexicon(spark, sf001), spark.read.parquet(out)
    assert given.exceptAll(extended).count() == 0 and extended.count() > given.count()
    sentence = spark.createDataFrame([(0, 0, found.where("lexicon_polarity is null").orderBy("polarity").first().word)], "reviewId long, pos int, sentence string")
    assert sentiment.score_sentences(sentence, extended).first().polarity < 0

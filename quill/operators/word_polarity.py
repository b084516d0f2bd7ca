"""Polarity of words, learnt from the company they keep.

A word that stands in the same sentences as positive lexicon words is likely
positive itself.  For every word, the positive and the negative scores of the other
words in its sentences are summed up and held against those of the whole corpus.  A
word's own score is taken out of both, so what is learnt for a lexicon word can be
compared with its entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import TOKEN_PATTERN, Lexicon
from ..functions.text import lower_one_to_one

# Scores are summed as whole numbers, so that sums don't depend on their order.
UNIT = 10_000


def _score(word: Column, lexicon: Lexicon) -> Column:
    """The word's polarity in units, 0 if the lexicon gives it none."""
    if not lexicon.hit_words:
        return F.lit(0).cast("bigint")
    found = F.try_element_at(lexicon.map_column(), word)["p"]
    return F.when(word.isin(lexicon.hit_words), F.round(found * UNIT).cast("bigint")).otherwise(0)


def company(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per word: ``reviews`` and ``sentences`` that hold it, ``good`` and ``bad`` scores of the words around it.

    The row with a null word has the sums over all sentences.  Each sentence counts
    each of its words once.  Texts are read once, and sums are formed before the shuffle.
    """
    pieces = F.split(lower_one_to_one(F.coalesce("reviewText", F.lit(""))), r"[.!?\r\n]+")
    words = F.transform(pieces, lambda piece: F.array_distinct(F.regexp_extract_all(piece, F.lit(TOKEN_PATTERN), 0)))
    scored = F.transform(
        "_words", lambda found: F.transform(found, lambda w: F.struct(w.alias("word"), _score(w, lexicon).alias("score")))
    )

    def total(sentence: Column, sign: int) -> Column:
        return F.aggregate(
            sentence, F.lit(0).cast("bigint"), lambda sum_, w: sum_ + F.greatest(w["score"] * sign, F.lit(0).cast("bigint"))
        )

    summed = F.transform(
        "_scored", lambda s: F.struct(s.alias("words"), total(s, 1).alias("good"), total(s, -1).alias("bad"))
    )

    def entry(word: Column, reviews: int, sentences: int, good: Column, bad: Column) -> Column:
        return F.struct(
            word.alias("word"), F.lit(reviews).alias("reviews"), F.lit(sentences).alias("sentences"),
            good.cast("bigint").alias("good"), bad.cast("bigint").alias("bad"),
        )

    zero = F.lit(0)
    of_review = F.transform(F.array_distinct(F.flatten("_words")), lambda w: entry(w, 1, 0, zero, zero))
    of_corpus = F.transform("_summed", lambda s: entry(F.lit(None).cast("string"), 0, 1, s["good"], s["bad"]))
    of_words = F.flatten(
        F.transform(
            "_summed",
            lambda s: F.transform(
                s["words"],
                lambda w: entry(
                    w["word"], 0, 1, s["good"] - F.greatest(w["score"], zero), s["bad"] - F.greatest(-w["score"], zero)
                ),
            ),
        )
    )
    staged = texts.select(words.alias("_words")).withColumn("_scored", scored).withColumn("_summed", summed)
    sums = [F.sum(c).alias(c) for c in ("reviews", "sentences", "good", "bad")]
    return staged.select(F.inline(F.concat(of_review, of_corpus, of_words))).groupBy("word").agg(*sums)


def learn(texts: DataFrame, lexicon: Lexicon, min_reviews: int = 20) -> DataFrame:
    """(word, reviews, lexicon_polarity, polarity) of every word that enough reviews hold.

    ``polarity`` lies between -1 and 1.  It is 0 if the word stands with good and bad words
    as often as others do, or with neither.
    """
    found = company(texts, lexicon).checkpoint()
    totals = found.where("word is null").first()
    good, bad = (totals.good, totals.bad) if totals else (0, 0)
    own = _score(F.col("word"), lexicon) * F.col("sentences")

    def share(part: str, whole: int, own: Column) -> Column:
        rest = F.lit(whole).cast("bigint") - F.greatest(own, F.lit(0))
        return F.when(rest > 0, F.col(part) / rest).otherwise(0.0)

    shares = found.where(F.col("word").isNotNull() & (F.col("reviews") >= min_reviews)).select(
        "word", "reviews", share("good", good, own).alias("good"), share("bad", bad, -own).alias("bad")
    )
    total = F.col("good") + F.col("bad")
    known = F.try_element_at(lexicon.map_column(), F.col("word"))["p"] if lexicon.entries else F.lit(None)
    return shares.select(
        "word",
        "reviews",
        known.cast("double").alias("lexicon_polarity"),
        F.when(total > 0, (F.col("good") - F.col("bad")) / total).otherwise(0.0).alias("polarity"),
    )


def extend_lexicon(lexicon: DataFrame, learnt: DataFrame, known: list[str]) -> DataFrame:
    """The lexicon's entries, and an entry for each learnt word that isn't ``known``."""
    new = learnt.where(~F.col("word").isin(known)) if known else learnt
    return lexicon.unionByName(new.select("word", "polarity"), allowMissingColumns=True)

"""Adjacent word pairs that belong together, by their log-likelihood ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(texts: DataFrame, tokens: Column, stop_words: list[str]) -> DataFrame:
    """(x, y, count): how often two kept tokens stand next to each other in a text.

    A stop word parts its neighbours.  Pairs are made inside the row and counted
    before the shuffle.
    """
    listed = texts.select(tokens.alias("_tokens"))
    following = F.slice("_tokens", F.lit(2), F.greatest(F.size("_tokens") - 1, F.lit(0)))
    pairs = listed.select(F.explode(F.arrays_zip(F.col("_tokens").alias("x"), following.alias("y"))).alias("pair"))
    pairs = pairs.select("pair.x", "pair.y").where(F.col("y").isNotNull())
    kept = pairs.where(~F.col("x").isin(stop_words) & ~F.col("y").isin(stop_words))
    return kept.groupBy("x", "y").agg(F.count("*").alias("count"))


def likely_phrases(pairs: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """(phrase, count, score) of pairs that occur together more often than by chance.

    The score is the log-likelihood ratio of the pair's two-by-two table; 10.83 is
    reached by chance in one of a thousand pairs.
    """
    pairs = pairs.checkpoint()
    n = pairs.agg(F.sum("count").alias("n")).first().n or 0
    starts = pairs.groupBy("x").agg(F.sum("count").alias("a"))
    ends = pairs.groupBy("y").agg(F.sum("count").alias("b"))
    often = pairs.where(F.col("count") >= min_count)
    counted = often.join(starts, "x").join(ends, "y").select(
        F.concat_ws(" ", "x", "y").alias("phrase"), "count", *(F.col(c).cast("double").alias(c) for c in "ab")
    )
    both, a, b, total = F.col("count").cast("double"), F.col("a"), F.col("b"), F.lit(float(n))

    def cell(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    score = 2 * (
        cell(both, a * b / total)
        + cell(a - both, a * (total - b) / total)
        + cell(b - both, (total - a) * b / total)
        + cell(total - a - b + both, (total - a) * (total - b) / total)
    )
    scored = counted.withColumn("score", score)
    return scored.where((both * total > a * b) & (F.col("score") >= min_score)).select("phrase", "count", "score")


def with_phrases(tokens: DataFrame, phrases: DataFrame, key: str = "reviewId") -> DataFrame:
    """(key, pos, token) with each occurrence of a phrase as a further token, so that
    phrases count as terms like single words."""
    after = Window.partitionBy(key).orderBy("pos")
    following = F.when(F.lead("pos").over(after) == F.col("pos") + 1, F.lead("token").over(after))
    pairs = tokens.select(key, "pos", F.concat(F.col("token"), F.lit(" "), following).alias("token"))
    found = pairs.join(phrases.select(F.col("phrase").alias("token")), "token", "left_semi")
    return tokens.select(key, "pos", "token").unionByName(found)

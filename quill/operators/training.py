"""Training tables and the reproducible train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import settings
from ..schemas import FEATURE_COLUMNS, SENTIMENT_PREDICTORS


def split_label(
    key: Column, seed: int = settings.SPLIT_SEED, cutoff: str = settings.SPLIT_CUTOFF
) -> Column:
    """'train' when the first four hex digits of md5('<seed>:<key>') sort
    below ``cutoff``, else 'test'.  It depends on the key alone, so it is the
    same under any partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.when(F.substring(digest, 1, 4) < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str = "reviewid", seed: int = settings.SPLIT_SEED) -> DataFrame:
    return df.select(key, split_label(F.col(key), seed).alias("split"))


def class_distribution(df: DataFrame, label: str = "reviewerid", split: str = "split") -> DataFrame:
    return df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))


def lower_feature_names(features: DataFrame) -> DataFrame:
    return features.select(*[F.col(c).alias(c.lower()) for c in FEATURE_COLUMNS])


def attach_tfidf(features: DataFrame, weights: DataFrame, names: list[str],
                 key: str = "reviewId", out: str = "tfidf") -> DataFrame:
    """Left-join the TF-IDF map to the feature rows; a review without an
    entry gets 0.0 for every name."""
    zeros = F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>"),
        F.array(*[F.lit(0.0) for _ in names]) if names else F.array().cast("array<double>"),
    )
    joined = features.join(weights.select(key, F.col("weights").alias("_w")), key, "left")
    return joined.select(*features.columns, F.coalesce(F.col("_w"), zeros).alias(out))


def top_terms_per_author(
    weights: DataFrame, authors: DataFrame, n: int = 10, key: str = "reviewId"
) -> DataFrame:
    """(reviewerId, rank, term, mean_weight): the ``n`` vocabulary terms
    with the highest mean weight over each author's reviews (zeros
    included, zero means left out).  The ranking window holds one author's
    vocabulary, which is bounded by the vocabulary size."""
    entries = weights.join(authors.select(key, "reviewerId"), key, "inner").select(
        "reviewerId", F.explode("weights").alias("name", "weight")
    )
    means = entries.groupBy("reviewerId", "name").agg(F.avg("weight").alias("mean_weight"))
    w = Window.partitionBy("reviewerId").orderBy(F.col("mean_weight").desc(), F.col("name").asc())
    ranked = means.where(F.col("mean_weight") != 0).withColumn("rank", F.row_number().over(w))
    prefix = len("tfidf_")
    return ranked.where(F.col("rank") <= n).select(
        "reviewerId",
        F.col("rank").cast("int").alias("rank"),
        F.substring(F.col("name"), prefix + 1, 1 << 20).alias("term"),
        "mean_weight",
    )


def author_shares(rows: DataFrame, label: str = "reviewerid", terms: str = "tfidf") -> DataFrame:
    """(feature, author_share): the share of each predictor's variance that lies
    between authors, from 0.0 (tells nothing) to 1.0 (tells them apart).

    ``terms`` is the map of TF-IDF values.  Each task sums up its rows by author
    and feature; the last steps see one row per author and feature.  A predictor
    with one value throughout, or rows of one author, give exactly 0.0.
    """
    plain = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in SENTIMENT_PREDICTORS]
    )
    weights = F.transform(
        F.map_entries(terms), lambda e: F.struct(e["key"].alias("feature"), e["value"].alias("value"))
    )
    per_author = (
        rows.select(label, F.inline(F.concat(plain, weights)))
        .groupBy(label, "feature")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    feature = Window.partitionBy("feature")
    overall = F.sum(F.col("n") * F.col("mean")).over(feature) / F.sum("n").over(feature)
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2))
    within = F.sum(F.col("n") * F.col("variance"))
    one_value = (F.min("low") == F.max("high")) | (F.count(F.lit(1)) == 1)
    return (
        per_author.withColumn("overall", overall)
        .groupBy("feature")
        .agg(F.when(one_value, 0.0).otherwise(between / (between + within)).alias("author_share"))
    )

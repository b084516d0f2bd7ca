"""Approximate jobs: heaviest reviewers, distinct reviewers, frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sketches
from ..functions.text import tokenize
from ..operators.tfidf import kept_tokens
from ..sources import tables
from .text import scan_texts


def approx_author_counts(spark: SparkSession, data_dir: str, s: float = 0.001) -> DataFrame:
    recs = tables.review_records(spark, data_dir).where(F.col("reviewerID").isNotNull())
    hh = sketches.heavy_hitters(recs, F.array(F.col("reviewerID")), s)
    return hh.select(F.col("item").alias("reviewerID"), F.col("approx_count").alias("approx_reviews"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = tables.review_records(spark, data_dir)
    return sketches.approx_distinct(recs, "reviewerID").withColumnRenamed(
        "approx_distinct", "approx_authors"
    )


def approx_document_frequencies(spark: SparkSession, data_dir: str, s: float = 0.01) -> DataFrame:
    """Frequent terms of the whole corpus: each review contributes its
    distinct kept terms once; reviews without terms still count in N."""
    short = tables.stop_words(spark, data_dir, "short")
    docs = scan_texts(spark, data_dir)
    arr = kept_tokens(F.col("text"), short)
    if arr is None:
        # A very long list: all terms are counted, and stop words dropped after it.
        arr = tokenize(F.col("text"), 1)
    hh = sketches.heavy_hitters(docs, F.array_distinct(arr), s)
    hh = hh.join(short.select(F.col("word").alias("item")), "item", "left_anti")
    return hh.select(F.col("item").alias("term"), F.col("approx_count").alias("approx_docs"))

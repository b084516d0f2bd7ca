"""Term statistics of a review corpus, kept up to date as reviews change.

Two tables are stored.  ``reviews`` holds each review's latest state as its terms
with their counts, without the text.  ``terms`` holds how many reviews have each
term.  A delivery is held against the stored reviews, and for every review that it
adds or changes, the terms of the old state are taken out of the stored
frequencies and those of the new one are put in.  Unchanged reviews are never
tokenised again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_text, tokenize

KEY = ["reviewerID", "asin"]


def count_words(rows: DataFrame, words: str, terms: str) -> DataFrame:
    """``rows`` with the distinct entries of the array ``words``, in order, each with its count.

    Sorting makes equal words stand together; a run ends where the next begins.
    """
    words_in_order = rows.withColumn("_sorted", F.sort_array(words))
    starts = F.filter(
        F.transform("_sorted", lambda word, i: F.when((i == 0) | (word != F.get("_sorted", i - 1)), i)),
        lambda i: i.isNotNull(),
    )
    counted = F.transform(
        "_starts",
        lambda start, i: F.struct(
            F.get("_sorted", start).alias("term"),
            (F.coalesce(F.get("_starts", i + 1), F.size("_sorted")) - start).cast("bigint").alias("count"),
        ),
    )
    return words_in_order.withColumn("_starts", starts).withColumn(terms, counted).drop("_sorted", "_starts")


def review_terms(states: DataFrame, stop_words: list[str]) -> DataFrame:
    """(reviewerID, asin, arrived, terms, doc_length) of states of reviews.

    ``states`` has the text and ``arrived``, which orders the states of one review.
    A null text has no terms.  Everything happens inside the row.
    """
    words = F.filter(tokenize(normalize_text(F.col("reviewText"))), lambda w: ~w.isin(stop_words))
    kept = count_words(states.select(*KEY, "arrived", words.alias("_words")), "_words", "terms")
    return kept.select(*KEY, "arrived", "terms", F.size("_words").cast("bigint").alias("doc_length"))


def changed_reviews(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of ``latest`` that are new or newer than the stored ones, with the terms ``before``.

    Both sides have one row per review.  A state that is stored already changes nothing.
    """
    before = stored.select(*KEY, F.col("arrived").alias("_stored"), F.col("terms").alias("before"))
    joined = latest.join(before, KEY, "left")
    return joined.where(F.col("_stored").isNull() | (F.col("arrived") > F.col("_stored"))).drop("_stored")


def merge_reviews(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored reviews with the changed ones in their new state."""
    return stored.join(changes.select(*KEY), KEY, "left_anti").unionByName(changes.drop("before"))


def merge_frequencies(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """(term, docs) after the changes; terms that no review has any more are left out."""

    def signed(terms: str, sign: int) -> DataFrame:
        return changes.select(F.explode(F.col(terms)["term"]).alias("term"), F.lit(sign).cast("bigint").alias("docs"))

    both = signed("terms", 1)
    if stored is not None:
        both = both.unionByName(signed("before", -1)).unionByName(stored)
    return both.groupBy("term").agg(F.sum("docs").alias("docs")).where("docs > 0")


def ratio_weights(reviews: DataFrame, terms: DataFrame, n_docs: int) -> DataFrame:
    """One row per review and term with the ratio TF-IDF weight, from the stored tables."""
    weight = (F.col("count") / F.col("doc_length")) * F.log(F.lit(float(n_docs)) / (F.col("docs") + 1))
    return (
        reviews.select(*KEY, "doc_length", F.inline("terms"))
        .join(terms, "term")
        .select(*KEY, "term", "count", "doc_length", F.col("docs").alias("doc_freq"), weight.alias("weight"))
    )

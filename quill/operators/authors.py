"""Author counts and the choice of the most prolific authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings
from ..functions.votes import has_any_vote, helpful_rate


def author_counts(rows: DataFrame, author: str = "reviewerId") -> DataFrame:
    """Rows per author; partial counts on the map side absorb a hot author."""
    return rows.groupBy(author).agg(F.count(F.lit(1)).alias("reviews"))


def authors_in_band(
    counts: DataFrame, lo: int = settings.BAND_LO, hi: int = settings.BAND_HI
) -> DataFrame:
    """Authors whose count lies in [lo, hi], both ends included."""
    return counts.where(F.col("reviews").between(lo, hi))


def top_authors(
    counts: DataFrame,
    k: int = settings.TOP_K,
    lo: int = settings.BAND_LO,
    hi: int = settings.BAND_HI,
    author: str = "reviewerId",
) -> DataFrame:
    """The ``k`` largest counts inside the band, ties to the smaller author.

    The band applies before the limit.  ``orderBy().limit()`` plans as a
    top-k (each task keeps its best ``k``), so only ``k`` rows per task are
    exchanged; the rank is numbered over those ``k`` rows.
    """
    ordering = [F.col("reviews").desc(), F.col(author).asc()]
    chosen = authors_in_band(counts, lo, hi).orderBy(*ordering).limit(k)
    return chosen.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        F.col(author).alias("reviewerId") if author != "reviewerId" else F.col(author),
        F.col("reviews"),
    )


def keep_top_authors(rows: DataFrame, top: DataFrame, author: str = "reviewerId") -> DataFrame:
    """Rows of the chosen authors.  ``top`` holds at most k rows, so it is
    broadcast and the semi-join runs without shuffling ``rows``."""
    keys = top.select(F.col("reviewerId").alias(author))
    return rows.join(F.broadcast(keys), author, "left_semi").select(*rows.columns)


def author_helpfulness(feature_rows: DataFrame, top: DataFrame) -> DataFrame:
    """Per chosen author: review count, mean helpful rate, share of reviews
    with any vote, and mean stars."""
    h = F.col("helpful")
    return (
        keep_top_authors(feature_rows, top)
        .groupBy("reviewerId")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(helpful_rate(h)).alias("avg_helpful_rate"),
            F.avg(has_any_vote(h).cast("double")).alias("voted_share"),
            F.avg(F.col("stars")).alias("avg_stars"),
        )
    )

"""Operators over dump review records: projection, cleaning, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.votes import has_vote_pair, helpful_rate
from ..schemas import REVIEW_RECORD_FIELDS
from .numbering import assign_ids


def project_reviews(numbered: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keep id, author, votes, text and rating under their numbered names."""
    return numbered.select(
        F.col("reviewId").cast("bigint").alias("reviewId"),
        F.col("reviewerID").alias("reviewerId"),
        F.col("helpful"),
        F.col("reviewText"),
        F.col("overall").alias("stars"),
        *(carry or []),
    )


def number_reviews(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Number every dump row in dump order, then project the five fields.

    Ids are assigned before any filter, so they are the same whichever
    later step reads them.  ``carry`` names extra columns (already computed
    from each row, such as scores) that ride along.
    """
    slim = records.select(
        "reviewerID", "helpful", "reviewText", "overall", "src_file", "src_line", *(carry or [])
    )
    return project_reviews(assign_ids(slim), carry)


def helpful_rates(numbered: DataFrame) -> DataFrame:
    return numbered.select("reviewId", helpful_rate(F.col("helpful")).alias("helpfulRate"))


def is_feature_row(author: str = "reviewerId", stars: str = "stars", helpful: str = "helpful"):
    """The rule for a review to get a feature row: author and rating present,
    and a vote pair of at least two elements."""
    return F.col(author).isNotNull() & F.col(stars).isNotNull() & has_vote_pair(F.col(helpful))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (reviewerID, asin): the latest in dump order.

    A grouped ``max_by`` keeps partial aggregation on the map side, so a key
    with many versions never gathers its rows in one task.
    """
    ordering = F.struct("src_file", "src_line")
    whole = F.struct(*[F.col(c) for c in REVIEW_RECORD_FIELDS])
    return (
        records.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID", "asin")
        .agg(F.max_by(whole, ordering).alias("_row"))
        .select(*[F.col("_row").getField(c).alias(c) for c in REVIEW_RECORD_FIELDS])
    )


VALIDATION_CHECKS = [
    "null_reviewer",
    "null_text",
    "null_rating",
    "bad_rating",
    "bad_votes",
    "extra_votes",
    "votes_over_total",
    "repeated_row",
    "repeated_key",
]


def validate_records(
    records: DataFrame, position: tuple[str, ...] | None = ("src_file", "src_line")
) -> DataFrame:
    """Count rows failing each rule the feature table and selection rely on.

    Seven rules are row-local and share one aggregation pass.  The two
    duplicate rules need the distinct rows.  In the dump, rows at the same
    ``position`` (file, line) are copies of one line, so distinct rows are
    found by grouping on the position alone: the shuffle carries two small
    keys and the (reviewerID, asin) pair, never the review text.  With
    ``position=None`` rows are compared on every column instead.
    """
    h = F.col("helpful")
    size = F.size(h)
    row_rules = records.agg(
        F.count_if(F.col("reviewerID").isNull()).alias("null_reviewer"),
        F.count_if(F.col("reviewText").isNull()).alias("null_text"),
        F.count_if(F.col("overall").isNull()).alias("null_rating"),
        F.count_if(
            F.col("overall").isNotNull() & ~F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0)
        ).alias("bad_rating"),
        F.count_if(h.isNull() | (size < 2)).alias("bad_votes"),
        F.count_if(h.isNotNull() & (size > 2)).alias("extra_votes"),
        F.count_if(
            h.isNotNull() & (size >= 2) & F.coalesce(F.get(h, 0) > F.get(h, 1), F.lit(False))
        ).alias("votes_over_total"),
    )

    if position is None:
        distinct_rows = records.groupBy(*REVIEW_RECORD_FIELDS).agg(
            F.count(F.lit(1)).alias("_copies")
        )
    else:
        distinct_rows = records.groupBy(*position).agg(
            F.count(F.lit(1)).alias("_copies"),
            F.first("reviewerID").alias("reviewerID"),
            F.first("asin").alias("asin"),
        )
    repeated_row = distinct_rows.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_row")
    )
    per_key = (
        distinct_rows.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
        .groupBy("reviewerID", "asin")
        .agg(F.count(F.lit(1)).alias("_versions"))
    )
    repeated_key = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_versions") > 1, F.col("_versions"))), F.lit(0)).alias(
            "repeated_key"
        )
    )
    simple = ", ".join(f"'{c}', bigint(`{c}`)" for c in VALIDATION_CHECKS[:7])
    return (
        row_rules.selectExpr(f"stack(7, {simple}) as (check, failures)")
        .unionByName(repeated_row.selectExpr("'repeated_row' as check", "bigint(repeated_row) as failures"))
        .unionByName(repeated_key.selectExpr("'repeated_key' as check", "bigint(repeated_key) as failures"))
    )

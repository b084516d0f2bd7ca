"""Corpus statistics over normalised text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import PLACEHOLDERS


def placeholder_counts(normalized: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each placeholder word in the corpus, and the number of
    texts holding it.  Counts are made inside each row and summed in one
    aggregation, so the corpus is read once and nothing is exploded."""
    t = F.col(text)
    counts = [
        ((F.length(t) - F.length(F.replace(t, F.lit(w), F.lit("")))) / len(w)).cast("bigint")
        for w in PLACEHOLDERS
    ]
    per_row = normalized.select(*[c.alias(f"_c{i}") for i, c in enumerate(counts)])
    aggs = []
    for i in range(len(PLACEHOLDERS)):
        c = F.col(f"_c{i}")
        aggs += [F.coalesce(F.sum(c), F.lit(0)).alias(f"_o{i}"), F.count_if(c > 0).alias(f"_r{i}")]
    totals = per_row.agg(*aggs)
    stacked = ", ".join(
        f"'{w}', bigint(_o{i}), bigint(_r{i})" for i, w in enumerate(PLACEHOLDERS)
    )
    return totals.selectExpr(
        f"stack({len(PLACEHOLDERS)}, {stacked}) as (placeholder, occurrences, reviews)"
    )

"""Expressions over the ``helpful`` vote pair ``[helpful votes, total votes]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_vote_pair(helpful: Column) -> Column:
    """True when ``helpful`` is present and holds at least two elements."""
    return helpful.isNotNull() & (F.size(helpful) >= 2)


def helpful_rate(helpful: Column) -> Column:
    """First element over the second; 0.0 when the total is 0; not clamped.

    Elements after the second are ignored.  NULL when the pair is missing
    or shorter than two elements.
    """
    up = F.get(helpful, 0)
    total = F.get(helpful, 1)
    return (
        F.when(~has_vote_pair(helpful), F.lit(None).cast("double"))
        .when(total == 0, F.lit(0.0))
        .otherwise(F.try_divide(up.cast("double"), total.cast("double")))
    )


def has_any_vote(helpful: Column) -> Column:
    """True when the total (second element) is above 0."""
    return F.coalesce(F.get(helpful, 1) > 0, F.lit(False))

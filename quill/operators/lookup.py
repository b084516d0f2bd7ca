"""Size-checked collection of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Rows of a table of short keys and numbers that every executor can hold.
BROADCAST_ROWS = 1_000_000


def collect_bounded(df: DataFrame, limit: int) -> list[Row] | None:
    """All rows of ``df`` when there are at most ``limit``, else ``None``.

    At most ``limit + 1`` rows ever reach the driver, so callers can embed a
    small table in the plan and fall back to a join for a large one.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def sent_if_small(stored: DataFrame, limit: int | None = None) -> DataFrame:
    """``stored``, to be broadcast by joins if it has at most ``limit`` rows.

    Left to itself, Spark shuffles the large side of such a join before it knows how
    small the other side is.  ``stored`` is counted, so it should be checkpointed.
    """
    return F.broadcast(stored) if stored.count() <= (limit or BROADCAST_ROWS) else stored

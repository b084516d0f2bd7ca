"""One-pass approximate counts with bounded error.

Heavy hitters use a mergeable per-partition summary.  Each task counts the
items of its own rows and keeps only those whose count exceeds
``eps * n_p`` (``n_p`` being the rows the task saw); everything else is
dropped before the shuffle.  Summing the kept counts over tasks undercounts
an item by at most ``sum(eps * n_p) = eps * N``, so with
``eps = accuracy * support`` every item with true count >= ``support * N``
is found, none below ``(support - 2 * eps) * N`` is, and each estimate lies
within ``eps * N`` of the truth.  A task emits at most ``1 / eps`` items,
so the shuffle is bounded by the partition count, not by the number of
distinct items, and a hot item is a single counter, never a big group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, count bigint, rows bigint"


def _partition_summary(items: str, eps: float):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        n = 0
        for pdf in batches:
            n += len(pdf)
            exploded = pdf[items].explode().dropna()
            vc = exploded.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        kept = counts[counts > eps * n] if counts is not None else pd.Series(dtype="int64")
        out = pd.DataFrame(
            {"item": kept.index.astype(str), "count": kept.values.astype("int64"), "rows": 0}
        )
        # One extra row carries the number of rows the task saw.
        total = pd.DataFrame({"item": [None], "count": [0], "rows": [n]})
        yield pd.concat([out, total], ignore_index=True).astype({"count": "int64", "rows": "int64"})

    return summarize


def heavy_hitters(
    df: DataFrame, items: Column, support: float, accuracy: float = 0.1
) -> DataFrame:
    """(item, approx_count, total_rows) for the items whose estimate clears
    the midpoint between ``support * N / 2`` and ``(support - eps) * N``.

    ``items`` is an array column: each row contributes each of its items
    once.  ``N`` is the number of rows of ``df``; rows with no item count.
    """
    eps = accuracy * support
    staged = df.select(items.alias("_items"))
    summary = staged.mapInPandas(_partition_summary("_items", eps), _SUMMARY_SCHEMA)
    merged = summary.groupBy("item").agg(
        F.sum("count").alias("approx_count"), F.sum("rows").alias("_rows")
    ).checkpoint()
    n_rows = merged.where(F.col("item").isNull()).select("_rows").collect()
    n = int(n_rows[0][0]) if n_rows and n_rows[0][0] is not None else 0
    # Items at or above support * N estimate at least (support - eps) * N;
    # items below support * N / 2 estimate below that.  Cut midway.
    cut = 0.5 * ((support - eps) + 0.5 * support) * n
    return merged.where(F.col("item").isNotNull() & (F.col("approx_count") >= F.lit(cut))).select(
        "item", "approx_count", F.lit(n).cast("bigint").alias("total_rows")
    )


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values; sketches merge
    independently of partitioning and row order."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("approx_distinct"))

"""Required-column and key checks for stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import sent_if_small


def _judged(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Every row with the constraint that it breaks as ``reason``, or NULL.

    ``null_column`` names the first required column that is NULL; every copy
    of a key that occurs more than once is reported as ``duplicate_key``.
    The key count is a grouped count joined back, not a window, so a hot
    key cannot gather its rows in one task.  The repeated keys are stored: they are
    found once, however often the rows are used.
    """
    null_reason = reduce(
        lambda acc, c: acc.when(F.col(c).isNull(), F.lit(f"null_{c}")),
        required[1:],
        F.when(F.col(required[0]).isNull(), F.lit(f"null_{required[0]}")),
    )
    dup_keys = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias("_dup"))
    )
    tagged = df.join(sent_if_small(dup_keys.checkpoint()), key, "left")
    reason = F.when(F.col("_dup"), F.lit("duplicate_key")).otherwise(null_reason)
    return tagged.withColumn("reason", reason).drop("_dup")


def constraint_violations(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Rows breaking the table's constraints, with a reason."""
    return _judged(df, key, required).where(F.col("reason").isNotNull())


def split_valid(df: DataFrame, key: str, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows that satisfy the constraints, violation report)."""
    judged = _judged(df, key, required)
    good = judged.where(F.col("reason").isNull())
    return good.select(*df.columns), judged.where(F.col("reason").isNotNull())


def constraint_report(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    """(check, failures): NULL count per required column and the number of
    rows whose key repeats."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stacked = ", ".join(f"'null_{c}', bigint(`{c}`)" for c in required)
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("n"))
        .selectExpr("'duplicate_key' as check", "bigint(n) as failures")
    )
    return nulls.selectExpr(f"stack({len(required)}, {stacked}) as (check, failures)").unionByName(
        repeated
    )


__all__ = ["constraint_violations", "split_valid", "constraint_report"]

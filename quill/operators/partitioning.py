"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default:
    the cluster's parallelism) when it has fewer partitions, else return it
    unchanged.

    Large inputs already scan in many splits, so this only rebalances thin
    inputs (few files or row groups) before CPU-heavy per-row work.  Spark
    sorts rows before a round-robin exchange, so a retried task sends the
    same rows to the same partitions.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df

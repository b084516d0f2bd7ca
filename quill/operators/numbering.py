"""Dense ids in dump order.

The dump is a set of files of numbered lines.  A review's id is its 0-based
position when all rows are ordered by file, then line.  Rather than a global
sort (one range-partitioned pass plus a second pass to learn partition
sizes), each file is cut into blocks of ``LINES_PER_BLOCK`` line numbers, and
ids are made from two pieces that Spark computes in parallel:

* the row's position inside its block: ``row_number()`` over a window
  partitioned by file and block.  No window partition grows with the data,
  however large a file is;
* the block's offset: a prefix sum over the row counts of the blocks.  They
  are range-partitioned in dump order and summed in two levels (inside each
  range, then over the ranges), so no single task holds all blocks.

Both depend only on the data, so a recomputed partition (for example after
losing an executor) gets the same ids.  Identical copies of a line share a
position and take consecutive ids in either order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import shared_dir

LINES_PER_BLOCK = 20_000


def assign_ids(
    df: DataFrame,
    file_col: str = "src_file",
    line_col: str = "src_line",
    id_col: str = "reviewId",
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Add ``id_col``: exactly 0..N-1, in (file, line) order."""
    block = [file_col, "_block"]
    blocked = df.withColumn("_block", F.floor(F.col(line_col) / lines_per_block))
    in_block = Window.partitionBy(*block).orderBy(line_col)
    local = blocked.withColumn("_pos_in_block", F.row_number().over(in_block) - 1)
    return (
        local.join(block_offsets(blocked, block), block, "inner")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos_in_block")).cast("bigint"))
        .drop("_offset", "_pos_in_block", "_block")
    )


def block_offsets(df: DataFrame, block: list[str], ranges: int | None = None) -> DataFrame:
    """The columns ``block`` and _offset: the number of rows in all blocks that
    sort before this one.

    The counts are range-partitioned and checkpointed to the shared checkpoint
    folder, which pins the range each block falls in (range bounds come from
    sampling, which is not reproducible on a recompute).  A running sum inside
    each range plus the total of all earlier ranges gives the offset.  Only one
    row per range reaches the second level.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_block = df.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = (
        per_block.repartitionByRange(ranges, *block)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_range = Window.partitionBy("_range").orderBy(*block).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.select(
        *block, "_range", F.coalesce(F.sum("_rows").over(before_in_range), F.lit(0)).alias("_local")
    )
    totals = ranged.groupBy("_range").agg(F.sum("_rows").alias("_total"))
    # One row per range: a bounded, single-partition running sum.
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = totals.select(
        "_range", F.coalesce(F.sum("_total").over(before_range), F.lit(0)).alias("_base")
    )
    return local.join(F.broadcast(range_offsets), "_range").select(
        *block, (F.col("_base") + F.col("_local")).alias("_offset")
    )

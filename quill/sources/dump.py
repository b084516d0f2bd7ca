"""Reading the delivered JSON-lines dump into review records.

Every row gets its file and 1-based line number (``src_file``, ``src_line``):
the dump order that numbering follows.  Files are read in splits, so a file may
have any size.  A split's lines are counted first; a line's number is its place
in its split plus the lines of the file's earlier splits.  Lines are parsed with
the declared review schema; in ``FAILFAST`` mode a malformed line aborts the read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_REVIEW, REVIEW_RECORD_FIELDS
from ..settings import shared_dir


def _name_below(path: str) -> Column:
    """A file's path below the folder ``path``, or below the fixed part of a glob."""
    fixed = re.split(r"[*?\[{]", path)[0]
    root = path if fixed == path else fixed.rpartition("/")[0]
    root = re.sub(r"^\w+:/*", "/", root.rstrip("/"))
    full = F.col("_metadata.file_path")
    below = F.regexp_extract(full, f"^.*?{re.escape(root)}/(.+)$", 1)
    return F.when(below != "", below).when(full.endswith(root), F.col("_metadata.file_name")).otherwise(full)


def dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """(src_file, src_line, line) for every line of every file at ``path``.

    The lines are written once to the shared checkpoint folder, so that counting
    and numbering see the same splits.
    """
    shared_dir(spark)
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            _name_below(path).alias("src_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            # Rises by one from line to line within a split.
            F.monotonically_increasing_id().alias("_order"),
            F.col("value").alias("line"),
        )
        .checkpoint()
    )
    splits = lines.groupBy("src_file", "_start").agg(
        F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("src_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    shifts = splits.select("src_file", "_start", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(shifts, ["src_file", "_start"]).select(
        "src_file", (F.col("_order") + F.col("_shift")).alias("src_line"), "line"
    )


def read_dump(
    spark: SparkSession, path: str, schema: T.StructType = RAW_REVIEW, mode: str = "FAILFAST"
) -> DataFrame:
    """The dump at ``path`` as review records (the review fields, then
    ``src_file`` and ``src_line``)."""
    parsed = F.from_json(F.col("line"), schema, {"mode": mode})
    if mode.upper() == "FAILFAST":
        parsed = F.when(
            parsed.isNull(), F.raise_error(F.concat(F.lit("malformed dump line: "), F.col("line")))
        ).otherwise(parsed)
    rows = dump_lines(spark, path).select("src_file", "src_line", parsed.alias("_r"))
    return rows.select(
        *[F.col("_r").getField(f.name).alias(f.name) for f in schema.fields], "src_file", "src_line"
    ).select(*REVIEW_RECORD_FIELDS)

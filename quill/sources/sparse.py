"""The tab-separated sparse-vector format: ``<id> TAB <JSON object>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sparse_vectors(vectors: DataFrame, path: str, key: str = "reviewId",
                         weights: str = "weights") -> None:
    """One text line per document, in part files of a new folder.  Doubles are written in their shortest round-trip form."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.to_json(F.col(weights)))
    vectors.select(line.alias("value")).write.text(path)


def read_sparse_vectors(spark: SparkSession, path: str, key: str = "reviewId") -> DataFrame:
    """Read every part file of ``path`` back into (key, weights).

    A line without a tab, a non-decimal id, or a right side that is not a
    JSON object fails the read.
    """
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    # A step of its own, so that the check below doesn't parse each line once more.
    parsed = raw.select(
        F.get(parts, 0).cast("bigint").alias(key),
        F.get(parts, 1).isNull().alias("_short"),
        F.from_json(F.get(parts, 1), "map<string,double>", {"mode": "FAILFAST"}).alias("_parsed"),
    )
    checked = (
        F.when(F.col("_short"), F.raise_error(F.lit("sparse vector line without a tab")))
        .when(F.col("_parsed").isNull(), F.raise_error(F.lit("sparse vector weights are not a JSON object")))
        .otherwise(F.col("_parsed"))
    )
    return parsed.select(key, checked.cast("map<string,double>").alias("weights"))

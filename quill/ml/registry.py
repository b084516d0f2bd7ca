"""Which of several saved models is the published one.

A location holds the models and a table of publications.  Publishing a model adds a
row, so the published model is never changed or removed, and loaders see either
the old one or the new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def published(spark: SparkSession, location: str) -> str | None:
    """The path of the model published last at a location, if there is one."""
    try:
        rows = spark.read.parquet(f"{location}/published")
    except AnalysisException:
        return None
    return rows.agg(F.max_by("path", "number")).first()[0]


def publish(spark: SparkSession, location: str, path: str) -> None:
    """Make the model at ``path`` the one that is loaded from the location."""
    number = 0
    if published(spark, location):
        number = 1 + spark.read.parquet(f"{location}/published").agg(F.max("number")).first()[0]
    row = spark.createDataFrame([(number, path)], "number long, path string")
    row.coalesce(1).write.mode("append").parquet(f"{location}/published")

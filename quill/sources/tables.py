"""Parquet tables of a data folder, and stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_records")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def stop_words(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    """The stop-word list ``which`` ('short' or 'long') as a one-column table."""
    from pyspark.sql import functions as F

    return (
        read_table(spark, data_dir, "stop_words")
        .where(F.col("list") == which)
        .select("word")
        .distinct()
    )


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def anonymous_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anonymous_reviews")


def save_table(df: DataFrame, path: str, mode: str = "append", sort_by: str | None = None) -> None:
    """Store ``df`` as a parquet table at ``path``.

    ``mode='append'`` adds the rows, as an SQL ``INSERT ... SELECT`` does, so
    running a job twice stores its rows twice.  ``sort_by`` orders rows
    within each file, which gives tight parquet min/max statistics on that
    column for later pruning (the role of a warehouse sort key).
    """
    if sort_by is not None:
        df = df.sortWithinPartitions(sort_by)
    df.write.mode(mode).parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

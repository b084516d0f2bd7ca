"""JSON-lines readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jsonl(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST"
) -> DataFrame:
    """Scan JSON lines with a declared schema.

    ``FAILFAST`` makes a malformed line abort the read rather than
    silently producing a row of NULLs.  No schema inference pass is made.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, to a path that must not exist yet.

    Null fields are written as JSON nulls so that every line carries every
    key; part files are written in parallel, one per partition.
    """
    df.write.option("ignoreNullFields", "false").json(path)

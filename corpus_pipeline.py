"""A training corpus from raw documents, in stages.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so a failed run can go on from the last
stage.  ``run`` works below the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import bpe, decontamination, jobs, quality, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    chain = toxicity.train(docs, jobs.read(spark, data_dir, "labels"), jobs.TOXICITY_CATEGORIES)
    return docs.where(~toxicity.is_toxic(toxicity.categories("text", chain, docs), chain, "toxic"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are at least as likely good as bad."""
    weights = quality.train(docs, jobs.read(spark, data_dir, "labels"))
    return docs.where(quality.score("text", weights, docs) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id can't be told apart and stay.  Of repeated rows with
    one id, one stays.
    """
    found = simhash.near_duplicates(docs.select("doc_id", "text")).checkpoint()
    kept = docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    if found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept.select(docs.columns)
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id is null")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark text."""
    found = decontamination.overlaps(docs, jobs.read(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding gives its text back."""
    words = bpe.read_vocabulary(jobs.default_vocabulary())
    coded = bpe.coded(docs.select("doc_id", "lang", "source", "text"), words)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select(
        "doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens", exact.alias("exact")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        out = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}/{name}"
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs

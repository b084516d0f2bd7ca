"""Structured Streaming jobs over arriving feed files.

Feed files land below a root folder as ``feed/<date>/part-NNNNNN.jsonl``.
The file stream source picks up each new file exactly once (its progress
lives in the checkpoint's source log) in modification-time order.  A file
is read whole (``wholetext``) and split into numbered lines, so every line
keeps its (file_name, line_no) key; a feed file must therefore fit in one
task's memory.

* ``start_feed_ingest`` appends parsed reviews and quarantined lines to two
  tables from one stream.  Each micro-batch writes its own ``_batch``
  partition with dynamic partition overwrite, so a batch replayed after a
  failure replaces its own earlier output: no loss, no repeats.
* ``start_author_counts`` keeps a running count per reviewer in the state
  store and appends each batch's changed rows to a change table; the
  current count of a reviewer is its row of the latest batch.
* ``start_review_features`` scores each good review as in the batch
  feature job and appends to a parquet sink, whose commit log makes the
  output exactly-once.

Nothing is dropped for lateness: there is no watermark, since neither the
review day nor the delivery time bounds when a file may arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.votes import has_vote_pair, helpful_rate
from ..operators import feed, sentiment
from ..schemas import RAW_REVIEW_FIELDS


def _root_path(root: str) -> str:
    path = root
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path.rstrip("/")


# Files older than this, relative to the newest file seen, would be skipped
# by the file source; late deliveries must not be, so the window is wide.
MAX_FILE_AGE = "36500d"
# A micro-batch takes files up to this size together.  Every batch has a fixed cost, so
# many small files shouldn't make many batches.
BYTES_PER_BATCH = 1 << 30


def feed_line_stream(
    spark: SparkSession,
    root: str,
    pattern: str = "feed/*/*.jsonl",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of (file_name, line_no, file_time, line) from arriving files.

    A micro-batch takes up to ``files_per_batch`` files or, by default, ``BYTES_PER_BATCH``.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option(*limit)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(f"{root.rstrip('/')}/{pattern}")
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("file_time"),
        )
    )
    base = _root_path(root)
    name = F.regexp_extract(F.col("_path"), "^(?:file:)?/*" + _quote(base.lstrip("/")) + "/(.*)$", 1)
    pieces = files.select(
        name.alias("file_name"),
        "file_time",
        F.split(F.col("value"), "\n").alias("_lines"),
    )
    lines = pieces.select(
        "file_name", "file_time", F.size("_lines").alias("_n"),
        F.posexplode("_lines").alias("_pos", "line"),
    )
    # A final newline leaves one empty piece after the last line.
    return lines.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == ""))).select(
        "file_name",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        F.col("file_time").cast("timestamp").alias("file_time"),
        "line",
    )


def _quote(text: str) -> str:
    import re

    return re.escape(text)


def _batch_writer(reviews_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_feed_lines(batch).withColumn("_batch", F.lit(batch_id)).persist()
        good = classified.where(F.col("reason").isNull()).select(
            "file_name", "line_no", *RAW_REVIEW_FIELDS, "file_time", "_batch"
        )
        bad = classified.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason", "_batch"
        )
        for df, path in ((good, reviews_path), (bad, quarantine_path)):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_batch")
                .parquet(path)
            )
        classified.unpersist()

    return write


def start_feed_ingest(
    spark: SparkSession,
    root: str,
    reviews_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    lines = feed_line_stream(spark, root, files_per_batch=files_per_batch)
    writer = lines.writeStream.foreachBatch(_batch_writer(reviews_path, quarantine_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, reviews_path: str) -> DataFrame:
    return spark.read.parquet(reviews_path).select("file_name", "line_no", *RAW_REVIEW_FIELDS)


def read_quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("file_name", "line_no", "line", "reason")


def _changes_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return write


def start_author_counts(
    spark: SparkSession,
    root: str,
    changes_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    lines = feed_line_stream(spark, root, files_per_batch=files_per_batch)
    good = feed.classify_feed_lines(lines).where(F.col("reason").isNull())
    counts = good.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"), F.max("file_time").alias("last_file_time")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changes_writer(changes_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_author_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current counts: each reviewer's row from the latest batch that changed it."""
    changes = spark.read.parquet(changes_path)
    latest = F.max_by(F.struct("reviews", "last_file_time"), F.col("_batch"))
    return changes.groupBy("reviewerID").agg(latest.alias("_s")).select(
        "reviewerID",
        F.col("_s.reviews").cast("bigint").alias("reviews"),
        F.col("_s.last_file_time").alias("last_file_time"),
    )


STREAM_FEATURE_COLUMNS = [
    "file_name",
    "line_no",
    "reviewerId",
    "helpfulRate",
    "stars",
    "min_polarity",
    "max_polarity",
    "avg_polarity",
    "min_subjectivity",
    "max_subjectivity",
    "avg_subjectivity",
    "max_min_or_max_polarity",
    "magnitude_polarity",
]


def review_feature_stream(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    good = feed.classify_feed_lines(lines).where(
        F.col("reason").isNull() & F.col("overall").isNotNull() & has_vote_pair(F.col("helpful"))
    )
    base = good.select(
        "file_name",
        "line_no",
        F.col("reviewerID").alias("reviewerId"),
        helpful_rate(F.col("helpful")).alias("helpfulRate"),
        F.col("overall").cast("int").alias("stars"),
        "reviewText",
    )
    lex = sentiment.load_lexicon(lexicon)
    if lex is None:
        raise ValueError("the streaming feature job needs a lexicon small enough to embed")
    scored = sentiment.with_sentiment(base, lexicon, key="line_no")
    return scored.select(*STREAM_FEATURE_COLUMNS)


def start_review_features(
    spark: SparkSession,
    root: str,
    lexicon: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    lines = feed_line_stream(spark, root, files_per_batch=files_per_batch)
    writer = (
        review_feature_stream(lines, lexicon)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

"""Jobs over the review dump: numbering, checks, cleaning, author choice.

Each job takes a Spark session and the folder holding the tables
(``review_records.parquet``, ``lexicon.parquet``, ...), and returns its result
as a DataFrame.  Jobs that publish files write below the shared folder of
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..operators import authors, records
from ..operators.partitioning import spread
from ..operators.sentiment import is_feature_eligible
from ..schemas import NUMBERED_REVIEW
from ..sources import jsonl, tables
from ..sources.dump import read_dump


def numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump numbered in dump order, five fields kept."""
    return records.number_reviews(tables.review_records(spark, data_dir))


def number_reviews(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Number every dump review and write the numbered reviews as JSON lines.

    The file at ``out`` (a fresh run folder by default) must not exist; the
    rows returned are the file read back with the numbered schema.
    """
    out = out or settings.run_dir(spark, "numbered")
    jsonl.write_jsonl(numbered(spark, data_dir), out)
    return jsonl.read_jsonl(spark, out, NUMBERED_REVIEW)


def number_dump_files(spark: SparkSession, dump: str, out: str) -> DataFrame:
    """The same job over raw JSON-lines dump files (a path or glob)."""
    jsonl.write_jsonl(records.number_reviews(read_dump(spark, dump)), out)
    return jsonl.read_jsonl(spark, out, NUMBERED_REVIEW)


def validate_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.validate_records(tables.review_records(spark, data_dir))


def dedupe_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dedupe_records(tables.review_records(spark, data_dir))


def helpful_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.helpful_rates(numbered(spark, data_dir))


def _eligible_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    # Counting needs only the author: the scan reads three columns.
    recs = tables.review_records(spark, data_dir)
    return recs.select(
        F.col("reviewerID").alias("reviewerId"), F.col("overall").alias("stars"), "helpful"
    ).where(is_feature_eligible())


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.author_counts(_eligible_authors(spark, data_dir))


def authors_in_band(
    spark: SparkSession, data_dir: str, lo: int = settings.BAND_LO, hi: int = settings.BAND_HI
) -> DataFrame:
    return authors.authors_in_band(author_counts(spark, data_dir), lo, hi)


def top_authors(
    spark: SparkSession,
    data_dir: str,
    k: int = settings.TOP_K,
    lo: int = settings.BAND_LO,
    hi: int = settings.BAND_HI,
) -> DataFrame:
    return authors.top_authors(author_counts(spark, data_dir), k, lo, hi)


def chosen_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows with ``_chosen``: the row is a feature row of a chosen author.

    The chosen authors (at most k rows) are found once and broadcast, so
    flagging is a map stage.  Callers null the heavy columns of rows that are
    not chosen before numbering, so the numbering shuffle carries text only
    for the chosen authors' rows.
    """
    settings.shared_dir(spark)
    recs = spread(tables.review_records(spark, data_dir))
    top = top_authors(spark, data_dir).checkpoint().select(
        F.col("reviewerId").alias("reviewerID"), F.lit(True).alias("_top")
    )
    flagged = recs.join(F.broadcast(top), "reviewerID", "left")
    eligible = (
        F.col("overall").isNotNull() & F.col("helpful").isNotNull() & (F.size("helpful") >= 2)
    )
    return flagged.withColumn("_chosen", F.coalesce(F.col("_top"), F.lit(False)) & eligible).drop("_top")


def top_author_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered reviews of the chosen authors, before any text is scored."""
    flagged = chosen_flagged(spark, data_dir).withColumn(
        "reviewText", F.when(F.col("_chosen"), F.col("reviewText"))
    )
    numbered = records.number_reviews(flagged, carry=["_chosen"])
    return numbered.where(F.col("_chosen")).drop("_chosen")


def top_author_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _eligible_authors(spark, data_dir)
    return authors.author_helpfulness(rows, top_authors(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """N of the ratio IDF: every dump row, counted from the data."""
    return tables.review_records(spark, data_dir).agg(F.count(F.lit(1)).alias("documents"))


# Reference SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return; the tests compare against it.

NUMBERED_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src_file, src_line) - 1 AS BIGINT) AS reviewId,
       reviewerID AS reviewerId, helpful, reviewText, overall AS stars
FROM review_records
"""

HELPFUL_RATE_SQL = f"""
SELECT reviewId,
       CASE WHEN helpful IS NULL OR len(helpful) < 2 THEN NULL
            WHEN helpful[2] = 0 THEN 0.0
            ELSE CAST(helpful[1] AS DOUBLE) / CAST(helpful[2] AS DOUBLE) END AS helpfulRate
FROM ({NUMBERED_REVIEWS_SQL})
"""

FEATURE_ROW_FILTER_SQL = (
    "reviewerID IS NOT NULL AND overall IS NOT NULL AND helpful IS NOT NULL AND len(helpful) >= 2"
)

AUTHOR_COUNTS_SQL = f"""
SELECT reviewerID AS reviewerId, count(*) AS reviews
FROM review_records WHERE {FEATURE_ROW_FILTER_SQL}
GROUP BY reviewerID
"""

AUTHORS_IN_BAND_SQL = f"""
SELECT * FROM ({AUTHOR_COUNTS_SQL}) WHERE reviews BETWEEN 200 AND 10000
"""

TOP_AUTHORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, reviewerId) AS INTEGER) AS rank,
       reviewerId, reviews
FROM ({AUTHORS_IN_BAND_SQL})
ORDER BY reviews DESC, reviewerId
LIMIT 100
"""

TOP_AUTHOR_REVIEWS_SQL = f"""
SELECT n.* FROM ({NUMBERED_REVIEWS_SQL}) n
WHERE n.reviewerId IN (SELECT reviewerId FROM ({TOP_AUTHORS_SQL}))
  AND n.stars IS NOT NULL AND n.helpful IS NOT NULL AND len(n.helpful) >= 2
"""

TOP_AUTHOR_HELPFULNESS_SQL = f"""
SELECT reviewerID AS reviewerId, count(*) AS reviews,
       avg(CASE WHEN helpful[2] = 0 THEN 0.0
                ELSE CAST(helpful[1] AS DOUBLE) / CAST(helpful[2] AS DOUBLE) END) AS avg_helpful_rate,
       avg(CASE WHEN helpful[2] > 0 THEN 1.0 ELSE 0.0 END) AS voted_share,
       avg(overall) AS avg_stars
FROM review_records
WHERE {FEATURE_ROW_FILTER_SQL}
  AND reviewerID IN (SELECT reviewerId FROM ({TOP_AUTHORS_SQL}))
GROUP BY reviewerID
"""

CORPUS_SIZE_SQL = "SELECT count(*) AS documents FROM review_records"

VALIDATION_COUNTS_SQL = """
WITH r AS (SELECT * FROM review_records),
d AS (SELECT DISTINCT * FROM review_records),
k AS (SELECT reviewerID, asin, count(*) AS n FROM d
      WHERE reviewerID IS NOT NULL AND asin IS NOT NULL GROUP BY ALL)
SELECT 'null_reviewer' AS check, count(*) FILTER (WHERE reviewerID IS NULL) AS failures FROM r
UNION ALL SELECT 'null_text', count(*) FILTER (WHERE reviewText IS NULL) FROM r
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE overall IS NULL) FROM r
UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE overall IS NOT NULL
                                              AND overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) FROM r
UNION ALL SELECT 'bad_votes', count(*) FILTER (WHERE helpful IS NULL OR len(helpful) < 2) FROM r
UNION ALL SELECT 'extra_votes', count(*) FILTER (WHERE len(helpful) > 2) FROM r
UNION ALL SELECT 'votes_over_total', count(*) FILTER (WHERE len(helpful) >= 2
                                                    AND helpful[1] > helpful[2]) FROM r
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM r) - (SELECT count(*) FROM d)
UNION ALL SELECT 'repeated_key', coalesce((SELECT sum(n) FROM k WHERE n > 1), 0)
"""

DEDUPED_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID, asin
                               ORDER BY src_file DESC, src_line DESC) AS rn
  FROM review_records WHERE reviewerID IS NOT NULL)
WHERE rn = 1
"""

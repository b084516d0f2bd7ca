"""Feed jobs: parse, quarantine, merge into the review set, re-choose authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..operators import authors, corpus_terms, feed, history, records
from ..operators.partitioning import spread
from ..schemas import RAW_REVIEW_FIELDS
from ..sources import tables


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed_lines(tables.feed_lines(spark, data_dir))


def quarantine_feed_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bad feed lines with their reason, also written to a quarantine table."""
    bad = feed.quarantine_feed_lines(tables.feed_lines(spark, data_dir))
    out = out or settings.run_dir(spark, "quarantine")
    bad.write.mode("append").parquet(out)
    return tables.load_table(spark, out)


def merged_reviews(
    spark: SparkSession, data_dir: str, stored_table: str | None = None, texts: bool = True
) -> DataFrame:
    """The stored reviews with every good feed record merged in.

    ``stored_table`` is a table that an earlier merge wrote; without one the
    deduplicated dump is merged into.  ``texts=False`` leaves texts and titles
    null, so that they are neither read from the dump nor shuffled.
    """
    blank = {} if texts else {c: F.lit(None).cast("string") for c in ("reviewText", "summary")}
    if stored_table is None:
        dump = tables.review_records(spark, data_dir).withColumns(blank)
        stored = feed.as_stored(records.dedupe_records(dump))
    else:
        stored = tables.load_table(spark, stored_table)
    lines = tables.feed_lines(spark, data_dir)
    good = feed.classify_feed_lines(lines).where(F.col("reason").isNull())
    return feed.merge_feed(stored.withColumns(blank), good.withColumns(blank))


def upsert_reviews_from_feed(
    spark: SparkSession, data_dir: str, table: str | None = None, stored_table: str | None = None
) -> DataFrame:
    """Merge the feed into the stored review table and return the new table.

    The new version (with its version keys) is written to ``table``, a fresh
    location, and ``stored_table`` names the version before it; the first merge
    starts from the dump.  Merging the same feed again gives the same rows.
    """
    merged = merged_reviews(spark, data_dir, stored_table)
    table = table or settings.run_dir(spark, "reviews")
    merged.write.parquet(table)
    return tables.load_table(spark, table).select(*RAW_REVIEW_FIELDS, "origin")


def review_version_history(
    spark: SparkSession, data_dir: str, table: str | None = None, stored_table: str | None = None
) -> DataFrame:
    """Merge the feed into the stored history of reviews and return all versions.

    The new history is written to ``table``, a fresh location.  ``stored_table`` names the
    one before it, whose versions stay even if their deliveries are gone; the first
    history starts from the dump.
    """
    lines = tables.feed_lines(spark, data_dir)
    states = history.feed_states(feed.classify_feed_lines(lines).where(F.col("reason").isNull()))
    if stored_table is None:
        stored, states = None, history.dump_states(tables.review_records(spark, data_dir)).unionByName(states)
    else:
        stored = tables.load_table(spark, stored_table)
    table = table or settings.run_dir(spark, "review-history")
    history.merge(stored, states).write.parquet(table)
    return history.versions(tables.load_table(spark, table))


def refresh_corpus_tfidf(
    spark: SparkSession, data_dir: str, table: str | None = None, stored_table: str | None = None
) -> DataFrame:
    """Merge the feed into the stored term statistics and return the corpus's ratio TF-IDF values.

    The new statistics are written to ``table``, a fresh location, and ``stored_table``
    names those before; the first ones are made from the dump.  Only delivered texts
    are tokenised.  Deliveries can come one by one, all at once, twice or late, with the same result.
    """
    stop_words = [r.word for r in tables.stop_words(spark, data_dir, "short").collect()]
    table = table or settings.run_dir(spark, "corpus-terms")
    if stored_table is None:
        stored_table = f"{table}/dump"
        dump = history.dump_states(spread(tables.review_records(spark, data_dir)))
        history.latest(corpus_terms.review_terms(dump, stop_words)).write.parquet(f"{stored_table}/reviews")
        first = tables.load_table(spark, f"{stored_table}/reviews")
        corpus_terms.merge_frequencies(None, first).write.parquet(f"{stored_table}/terms")
    reviews, terms = (tables.load_table(spark, f"{stored_table}/{name}") for name in ("reviews", "terms"))

    lines = tables.feed_lines(spark, data_dir)
    good = history.feed_states(feed.classify_feed_lines(lines).where(F.col("reason").isNull()))
    latest = history.latest(corpus_terms.review_terms(good, stop_words))
    changes = corpus_terms.changed_reviews(reviews, latest).checkpoint()
    corpus_terms.merge_reviews(reviews, changes).write.parquet(f"{table}/reviews")
    corpus_terms.merge_frequencies(terms, changes).write.parquet(f"{table}/terms")

    reviews, terms = (tables.load_table(spark, f"{table}/{name}") for name in ("reviews", "terms"))
    return corpus_terms.ratio_weights(reviews, terms, reviews.count())


def refresh_top_authors(
    spark: SparkSession,
    data_dir: str,
    k: int = settings.TOP_K,
    lo: int = settings.BAND_LO,
    hi: int = settings.BAND_HI,
) -> DataFrame:
    rows = feed.merged_author_rows(merged_reviews(spark, data_dir, texts=False))
    return authors.top_authors(authors.author_counts(rows), k, lo, hi)


def feed_lateness(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """How late feed reviews and files arrive, per delivery date."""
    return feed.lateness_report(feed.classify_feed_lines(tables.feed_lines(spark, data_dir)), late_days)

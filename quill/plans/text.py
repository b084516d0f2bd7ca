"""Text jobs: normalisation, tokens, term statistics and both TF-IDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..functions.text import PLACEHOLDERS
from ..functions.text import normalize_text as normalize
from ..functions.text import tokenize
from ..operators import phrases, records, tfidf
from ..operators.partitioning import spread
from ..operators.text_stats import placeholder_counts as count_placeholders
from ..sources import sparse, tables
from . import reviews


def normalized(numbered: DataFrame) -> DataFrame:
    return numbered.select("reviewId", normalize(F.col("reviewText")).alias("text"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reviewId, normalised text) for every dump row.  The text is
    normalised right after the scan and carried through the numbering."""
    recs = spread(tables.review_records(spark, data_dir))
    with_text = recs.withColumn("text", normalize(F.col("reviewText")))
    return records.number_reviews(with_text, carry=["text"]).select("reviewId", "text")


def placeholder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # Counting needs no ids: normalise the text column straight from the scan.
    return count_placeholders(scan_texts(spark, data_dir))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    short = tables.stop_words(spark, data_dir, "short")
    return tfidf.tokens(normalize_text(spark, data_dir), short, min_len=1)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.term_counts(word_tokens(spark, data_dir))


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.doc_lengths(word_tokens(spark, data_dir))


def scan_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every dump row, without ids: for corpus-wide
    statistics that never name a review, which so skip the numbering
    shuffle.  Each row is one review; copies count separately."""
    recs = spread(tables.review_records(spark, data_dir).select("reviewText"))
    return recs.select(normalize(F.col("reviewText")).alias("text"))


def doc_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    found = frequencies_of(scan_texts(spark, data_dir), tables.stop_words(spark, data_dir, "short"))
    return tfidf.doc_frequencies(term_counts(spark, data_dir)) if found is None else found


def frequencies_of(texts: DataFrame, stop_words: DataFrame) -> DataFrame | None:
    """Reviews per term: each review's distinct kept terms, made inside the
    row, then one count by term with map-side partial aggregation.  ``None`` if
    there are too many stop words for that."""
    arr = tfidf.kept_tokens(F.col("text"), stop_words)
    if arr is None:
        return None
    terms = texts.select(F.explode(F.array_distinct(arr)).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))


def corpus_phrases(
    spark: SparkSession, data_dir: str, min_count: int = 5, min_score: float = 10.83
) -> DataFrame:
    """Adjacent word pairs of the whole corpus that belong together, to serve as terms."""
    short = [r.word for r in tables.stop_words(spark, data_dir, "short").collect()]
    pairs = phrases.pair_counts(scan_texts(spark, data_dir), tokenize(F.col("text")), short)
    return phrases.likely_phrases(pairs, min_count, min_score)


def corpus_documents(spark: SparkSession, data_dir: str) -> int:
    """N of the ratio IDF.  A row count of the parquet scan, answered from
    file footers; every row counts, including empty texts."""
    return tables.review_records(spark, data_dir).count()


def tfidf_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term statistics and weights of every review.  The normalised texts are stored and read
    twice, which takes less room than storing and shuffling their terms."""
    short = tables.stop_words(spark, data_dir, "short")
    texts = normalize_text(spark, data_dir).checkpoint()
    counts = tfidf.ratio_counts(texts, short)
    return tfidf.ratio_weights(counts, corpus_documents(spark, data_dir), frequencies=frequencies_of(texts, short))


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.sparse_vectors(tfidf_ratio(spark, data_dir))


def whole_corpus_tfidf(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one sparse ratio TF-IDF vector per review as tab-separated part
    files and return the vectors read back."""
    out = out or settings.run_dir(spark, "sparse-vectors")
    sparse.write_sparse_vectors(sparse_vectors(spark, data_dir), out)
    return sparse.read_sparse_vectors(spark, out)


def read_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_corpus_tfidf(spark, data_dir)


def qualifying_weights(
    spark: SparkSession, data_dir: str, threshold: float = settings.FEATURE_THRESHOLD
) -> DataFrame:
    """(reviewId, name, weight) of the entries above ``threshold``.

    A weight is at most what it would be if no other review had the term.  Texts and
    terms that stay below the threshold even so are left out before they are
    shuffled; the others get their exact weights.
    """
    short = tables.stop_words(spark, data_dir, "short")
    n_docs = corpus_documents(spark, data_dir)
    text = tfidf.text_if_qualifying(normalize(F.col("reviewText")), short, n_docs, threshold)
    recs = spread(tables.review_records(spark, data_dir)).withColumn("text", text)
    texts = records.number_reviews(recs, carry=["text"]).select("reviewId", "text").where("text is not null")
    counts = tfidf.possibly_qualifying(tfidf.ratio_counts(texts, short), n_docs, threshold).checkpoint()
    # Without such terms there is no frequency to look up.
    terms = counts.select("term").distinct()
    frequencies = terms.withColumn("docs", F.lit(1)) if counts.isEmpty() else doc_frequencies(spark, data_dir)
    weights = tfidf.ratio_weights(counts, n_docs, frequencies=frequencies.join(terms, "term", "left_semi"))
    return tfidf.qualifying(weights.select("reviewId", tfidf.feature_name(F.col("term")).alias("name"), "weight"), threshold)


def select_threshold_features(
    spark: SparkSession, data_dir: str, threshold: float = settings.FEATURE_THRESHOLD
) -> DataFrame:
    return tfidf.select_features(qualifying_weights(spark, data_dir, threshold))


def dense_tfidf_table(
    spark: SparkSession,
    data_dir: str,
    threshold: float = settings.FEATURE_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """Densify the sparse vectors over the selected features.

    The stored table (at ``out``, a fresh run folder by default) has the id
    and one non-null double column per selected feature, in name order; the
    rows returned are read from it and carry those columns as a map.
    """
    features = select_threshold_features(spark, data_dir, threshold).checkpoint()
    dense = tfidf.densify(sparse_vectors(spark, data_dir), features)
    out = out or settings.run_dir(spark, "dense-features")
    # The names become the stored table's columns, so the driver needs them all.
    names = [r.name for r in features.collect()]
    tfidf.wide_table(dense, names).write.parquet(out)
    return tfidf.dense_maps(tables.load_table(spark, out), names)


# Reference SQL (DuckDB) for the text jobs.  DuckDB's regular expressions
# are RE2, whose \w and \b are ASCII, so "whole word" is written with \b.

NORMALIZED_TEXT_SQL = r"""
SELECT reviewId,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    lower(coalesce(reviewText, '')),
    '\$[0-9]+', 'moneyplaceholder', 'g'),
    '\b[0-9]+(?:st|nd|rd|th)\b', 'orderplaceholder', 'g'),
    '\b1[0-9]{3}\b', 'yearplaceholder', 'g'),
    '\b[0-9]+s\b', 'decadeplaceholder', 'g'),
    '\b[0-9]+(?:yr|yrs|year|years)\b', 'yearcountplaceholder', 'g'),
    '\b[0-9]+(?:w|wk|wks|week|weeks)\b', 'weekcountplaceholder', 'g'),
    '\b[0-9]+(?:m|month|months)\b', 'monthscountplaceholder', 'g'),
    '\b[0-9]+(?:d|day|days)\b', 'dayscountplaceholder', 'g'),
    '\b[0-9]+(?:t|ton|tons|lb|pound|pounds|kg|g|gram|grams|oz)\b', 'weightplaceholder', 'g'),
    '\b[0-9][A-z]+', 'othercountsplaceholder', 'g'),
    '\b[0-9]+\b', 'numberplaceholder', 'g'),
    '\W', ' ', 'g') AS text
FROM (""" + reviews.NUMBERED_REVIEWS_SQL + ")"

PLACEHOLDER_COUNTS_SQL = (
    "WITH t AS (" + NORMALIZED_TEXT_SQL + "), w(placeholder) AS (VALUES "
    + ", ".join(f"('{w}')" for w in PLACEHOLDERS)
    + """)
SELECT placeholder,
       CAST(coalesce(sum((length(text) - length(replace(text, placeholder, ''))) // length(placeholder)), 0) AS BIGINT) AS occurrences,
       count(*) FILTER (WHERE contains(text, placeholder)) AS reviews
FROM w, t GROUP BY placeholder"""
)

WORD_TOKENS_SQL = (
    "WITH t AS (SELECT reviewId, regexp_extract_all(text, '\\w+') AS toks FROM ("
    + NORMALIZED_TEXT_SQL
    + """)),
e AS (SELECT reviewId, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT reviewId, pos, token FROM e
WHERE token NOT IN (SELECT word FROM stop_words WHERE list = 'short')"""
)

TERM_COUNTS_SQL = (
    "SELECT reviewId, token AS term, count(*) AS count FROM (" + WORD_TOKENS_SQL + ") GROUP BY ALL"
)

DOC_LENGTHS_SQL = "SELECT reviewId, count(*) AS length FROM (" + WORD_TOKENS_SQL + ") GROUP BY ALL"

DOC_FREQUENCIES_SQL = "SELECT term, count(*) AS docs FROM (" + TERM_COUNTS_SQL + ") GROUP BY ALL"

CORPUS_PHRASES_SQL = (
    "WITH t AS (" + WORD_TOKENS_SQL + "), p AS (SELECT l.token AS x, r.token AS y, count(*) AS c "
    "FROM t l JOIN t r ON l.reviewId = r.reviewId AND r.pos = l.pos + 1 GROUP BY ALL), "
    """w AS (SELECT x || ' ' || y AS phrase, c, sum(c) OVER (PARTITION BY x)::DOUBLE AS a,
                   sum(c) OVER (PARTITION BY y)::DOUBLE AS b, sum(c) OVER ()::DOUBLE AS n FROM p),
cells AS (SELECT phrase, c, a, b, n, unnest([c, a - c, b - c, n - a - b + c]) AS o,
                 unnest([a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n]) AS e FROM w)
SELECT phrase, c AS count, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells GROUP BY phrase, c, a, b, n
HAVING c >= 5 AND c * n > a * b AND score >= 10.83"""
)

TFIDF_RATIO_SQL = (
    "WITH c AS (" + TERM_COUNTS_SQL + "), l AS (SELECT reviewId, sum(count) AS doc_length FROM c GROUP BY ALL), "
    "f AS (SELECT term, count(*) AS doc_freq FROM c GROUP BY ALL), n AS (SELECT count(*) AS n FROM review_records) "
    """SELECT c.reviewId, c.term, c.count, CAST(l.doc_length AS BIGINT) AS doc_length, f.doc_freq,
       (c.count / l.doc_length) * ln(n.n / (f.doc_freq + 1)) AS weight
FROM c JOIN l USING (reviewId) JOIN f USING (term), n"""
)

"""Feature jobs: sentence sentiment, the feature table, the selected
corpus with its vocabulary TF-IDF, and the training tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..functions.text import normalize_text as normalize
from ..functions.votes import helpful_rate
from ..operators import constraints, records, sentiment, tfidf, training, word_polarity
from ..operators.partitioning import spread
from ..schemas import FEATURE_COLUMNS, REVIEW_FEATURES, REVIEW_FEATURES_LOWER
from ..sources import csv, jsonl, tables
from . import reviews
from . import text as text_jobs
from .text import sparse_vectors


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentences(reviews.numbered(spark, data_dir))


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.score_sentences(
        split_sentences(spark, data_dir), tables.lexicon(spark, data_dir)
    )


def learn_sentiment_words(
    spark: SparkSession, data_dir: str, min_reviews: int = 20, out: str | None = None
) -> DataFrame:
    """Polarity of every common word of the reviews, learnt from the lexicon words around it.

    A lexicon with the given entries and the words that it lacked is written to ``out``, a
    fresh run folder by default; ``score_sentences`` can use it.  The given lexicon can have
    as many words as a plan literal holds (``settings.LITERAL_LOOKUP_LIMIT``).
    """
    given = tables.lexicon(spark, data_dir)
    lex = sentiment.load_lexicon(given)
    if lex is None:
        raise ValueError(f"the lexicon has more than {settings.LITERAL_LOOKUP_LIMIT} words")
    texts = spread(tables.review_records(spark, data_dir).select("reviewText"))
    learnt = word_polarity.learn(texts, lex, min_reviews).checkpoint()
    out = out or settings.run_dir(spark, "lexicon")
    word_polarity.extend_lexicon(given, learnt, sorted(lex.entries)).write.parquet(out)
    return learnt


def extreme_polarity_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded extreme-polarity fold for every numbered review."""
    scored = sentiment.with_sentiment(
        reviews.numbered(spark, data_dir).select("reviewId", "reviewText"),
        tables.lexicon(spark, data_dir),
        compat=True,
    )
    return scored.select("reviewId", "max_min_or_max_polarity", "magnitude_polarity")


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.review_features_from_records(
        tables.review_records(spark, data_dir), tables.lexicon(spark, data_dir)
    )


def extract_review_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    publish: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Write the feature rows as JSON lines, publish them, set rejects aside.

    ``out`` must not exist yet; ``publish`` (for example an object-store URI)
    receives a copy made by a parallel Spark write; reviews that cannot get
    a feature row go to ``rejects``.  Returns the feature file read back.
    """
    base = out or settings.run_dir(spark, "features")
    recs = tables.review_records(spark, data_dir)
    lexicon = tables.lexicon(spark, data_dir)
    lex = sentiment.load_lexicon(lexicon)
    if lex is None:
        numbered = reviews.numbered(spark, data_dir)
        feats = sentiment.review_features(numbered, lexicon)
        rejected = sentiment.rejected_reviews(numbered)
        scored = None
    else:
        # One scan, one scoring pass and one numbering shuffle feed both
        # outputs; the numbered rows are kept on disk between the writes.
        scored = sentiment.scored_numbered(recs, lex).persist(StorageLevel.DISK_ONLY)
        feats = sentiment.features_of_scored(scored)
        rejected = sentiment.rejects_of_scored(scored)
    jsonl.write_jsonl(feats, base)
    jsonl.write_jsonl(rejected, rejects or base + "-rejects")
    if scored is not None:
        scored.unpersist()
    if publish:
        spark.read.text(base).write.text(publish)
    return jsonl.read_jsonl(spark, base, REVIEW_FEATURES).select(*FEATURE_COLUMNS)


def load_feature_table(
    spark: SparkSession, data_dir: str, feature_file: str | None = None, table: str | None = None
) -> DataFrame:
    """Load the JSON feature file into the typed table at ``table``.

    Rows with a NULL in any column, or whose id repeats (every copy), are
    not loaded; they are written to ``<table>-violations`` with a reason.
    """
    if feature_file is None:
        feature_file = settings.run_dir(spark, "features")
        extract_review_features(spark, data_dir, out=feature_file)
    table = table or settings.run_dir(spark, "feature-table")
    raw = jsonl.read_jsonl(spark, feature_file, REVIEW_FEATURES).select(*FEATURE_COLUMNS)
    good, bad = constraints.split_valid(raw, "reviewId", FEATURE_COLUMNS)
    good.write.parquet(table)
    bad.write.parquet(table + "-violations")
    return tables.load_table(spark, table)


def selected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen authors' feature rows with their normalised ``text``.

    One pass: rows are flagged against the broadcast top authors, only
    chosen rows keep their text, which is scored and normalised in place
    right after the scan; then every row is numbered and the chosen ones
    are kept.  The result is bounded by k * hi rows.
    """
    lexicon = tables.lexicon(spark, data_dir)
    lex = sentiment.load_lexicon(lexicon)
    if lex is None:
        chosen = reviews.top_author_reviews(spark, data_dir)
        feats = sentiment.review_features(chosen, lexicon)
        return feats.join(selected_corpus_of(chosen), "reviewId")
    flagged = reviews.chosen_flagged(spark, data_dir).withColumn(
        "reviewText", F.when(F.col("_chosen"), F.col("reviewText"))
    )
    scored = sentiment.with_sentiment(flagged, lex, key=None).withColumn(
        "text", F.when(F.col("_chosen"), normalize(F.col("reviewText")))
    )
    numbered = records.number_reviews(
        scored, carry=["_chosen", "text", *sentiment.SENTIMENT_COLUMNS]
    ).where(F.col("_chosen"))
    return numbered.select(
        "reviewId",
        "reviewerId",
        helpful_rate(F.col("helpful")).alias("helpfulRate"),
        F.col("stars").cast("int").alias("stars"),
        *sentiment.SENTIMENT_COLUMNS,
        "text",
    )


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the chosen authors (bounded by k * hi rows)."""
    return selected_rows(spark, data_dir).select(*FEATURE_COLUMNS)


def select_top_author_features(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Append the chosen authors' feature rows to the filtered table, stored
    sorted by author; returns the rows of this run."""
    table = table or settings.run_dir(spark, "filtered-features")
    # This run's rows (at most k * hi) are checkpointed so that they can be
    # returned after the append, which leaves earlier runs' rows in the table.
    rows = selected_features(spark, data_dir).checkpoint()
    # Range partitioning plus a sort inside each file stores the rows in
    # reviewerId order across the part files, written in parallel.
    tables.save_table(rows.repartitionByRange("reviewerId"), table, mode="append", sort_by="reviewerId")
    return rows


def unload_selected_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the filtered table as one CSV file without a header."""
    filtered = select_top_author_features(spark, data_dir)
    out = out or settings.run_dir(spark, "unload")
    csv.export_csv(filtered.select(*FEATURE_COLUMNS), out, header=False, single_file=True)
    return csv.read_csv(spark, out, REVIEW_FEATURES)


def read_features_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read a headed CSV export of the filtered features (lower-case names)."""
    if path is None:
        path = settings.run_dir(spark, "unload-headed")
        filtered = select_top_author_features(spark, data_dir)
        csv.export_csv(training.lower_feature_names(filtered), path, header=True, single_file=True)
    return csv.read_csv(spark, path, REVIEW_FEATURES_LOWER, header=True)


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        selected_features(spark, data_dir)
        .groupBy("reviewerId")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("avg_polarity").alias("mean_polarity"),
            F.avg("avg_subjectivity").alias("mean_subjectivity"),
            F.avg("magnitude_polarity").alias("mean_magnitude"),
            F.avg((F.col("max_min_or_max_polarity") < 0).cast("double")).alias("negative_share"),
        )
    )


def stars_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        review_features(spark, data_dir)
        .groupBy("stars")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("avg_polarity").alias("mean_polarity"),
            F.avg("avg_subjectivity").alias("mean_subjectivity"),
            F.avg("helpfulRate").alias("mean_helpful_rate"),
        )
    )


# ---------------------------------------------------------------- corpus


def selected_corpus_of(selected_reviews: DataFrame) -> DataFrame:
    return selected_reviews.select("reviewId", normalize(F.col("reviewText")).alias("text"))


def chosen_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reviewId, reviewerId, text) of the chosen authors' reviews.

    The chosen rows are the same set the feature table selects.  Their text
    is normalised right after the scan; other rows travel through the
    numbering shuffle without text."""
    flagged = reviews.chosen_flagged(spark, data_dir).withColumn(
        "text", F.when(F.col("_chosen"), normalize(F.col("reviewText")))
    ).withColumn("reviewText", F.lit(None).cast("string"))
    numbered = records.number_reviews(flagged, carry=["_chosen", "text"])
    return numbered.where(F.col("_chosen")).select("reviewId", "reviewerId", "text")


def selected_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts of the chosen authors' reviews, paired by id."""
    return chosen_texts(spark, data_dir).select("reviewId", "text")


def vector_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    long = tables.stop_words(spark, data_dir, "long")
    return tfidf.tokens(selected_corpus(spark, data_dir), long, min_len=2)


def fit_vocabulary(
    spark: SparkSession, data_dir: str, max_features: int = settings.MAX_FEATURES
) -> DataFrame:
    return tfidf.fit_vocabulary(vector_tokens(spark, data_dir), max_features)


@dataclass
class SmoothModel:
    """A fitted vocabulary TF-IDF: the terms with their document counts, and
    the corpus size N they were counted over."""

    vocabulary: DataFrame
    n_docs: int

    def idf(self) -> DataFrame:
        return tfidf.smooth_idf(self.vocabulary, self.n_docs)

    def names(self) -> list[str]:
        return sorted(tfidf.FEATURE_PREFIX + r.term for r in self.vocabulary.select("term").collect())


def fit_smooth(
    corpus: DataFrame, long_stops: DataFrame, max_features: int = settings.MAX_FEATURES
) -> SmoothModel:
    toks = tfidf.tokens(corpus, long_stops, min_len=2)
    vocab = tfidf.fit_vocabulary(toks, max_features)
    rows = vocab.collect()  # at most max_features rows
    spark = corpus.sparkSession
    vocab_df = spark.createDataFrame(rows, vocab.schema) if rows else vocab
    return SmoothModel(vocab_df, corpus.count())


def apply_smooth(corpus: DataFrame, long_stops: DataFrame, model: SmoothModel) -> DataFrame:
    toks = tfidf.tokens(corpus, long_stops, min_len=2)
    return tfidf.tfidf_smooth(corpus, toks, model.idf())


def tfidf_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = selected_corpus(spark, data_dir).checkpoint()
    long = tables.stop_words(spark, data_dir, "long")
    return apply_smooth(corpus, long, fit_smooth(corpus, long))


def author_term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = chosen_texts(spark, data_dir).checkpoint()
    corpus = chosen.select("reviewId", "text")
    long = tables.stop_words(spark, data_dir, "long")
    weights = apply_smooth(corpus, long, fit_smooth(corpus, long))
    return training.top_terms_per_author(weights, chosen.select("reviewId", "reviewerId"))


# --------------------------------------------------------- training tables


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Selected feature rows (lower-case names) with the TF-IDF map fitted
    on all selected rows, and the TF-IDF names in order."""
    rows = selected_rows(spark, data_dir).checkpoint()
    chosen = rows.select(*FEATURE_COLUMNS)
    corpus = rows.select("reviewId", "text")
    long = tables.stop_words(spark, data_dir, "long")
    model = fit_smooth(corpus, long)
    weights = apply_smooth(corpus, long, model)
    names = model.names()
    table = training.attach_tfidf(chosen, weights, names)
    lowered = [F.col(c).alias(c.lower()) for c in FEATURE_COLUMNS]
    return table.select(*lowered, "tfidf"), names


def build_training_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The training table, exported as one headed CSV ordered by reviewid:
    the twelve feature columns, then one tfidf_<term> column per term."""
    rows, names = training_rows(spark, data_dir)
    rows = rows.checkpoint()
    out = out or settings.run_dir(spark, "training-table")
    wide = rows.select(
        *[c.lower() for c in FEATURE_COLUMNS], *tfidf.wide_columns(names, source="tfidf")
    ).orderBy("reviewid")
    csv.export_csv(wide, out, header=True, single_file=True)
    return rows.orderBy("reviewid")


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature tells the chosen authors apart."""
    rows, _ = training_rows(spark, data_dir)
    return training.author_shares(rows)


def training_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and author of the training table's rows, found without reading texts."""
    rows = reviews.top_author_reviews(spark, data_dir)
    return rows.select(F.col("reviewId").alias("reviewid"), F.col("reviewerId").alias("reviewerid"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_test_split(training_ids(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_ids(spark, data_dir)
    labelled = rows.select("reviewerid", training.split_label(F.col("reviewid")).alias("split"))
    return training.class_distribution(labelled)


def whole_corpus_training_table(
    spark: SparkSession, data_dir: str, threshold: float = settings.FEATURE_THRESHOLD
) -> DataFrame:
    """Every feature row with its dense whole-corpus TF-IDF features."""
    names = text_jobs.select_threshold_features(spark, data_dir, threshold).checkpoint()
    dense = tfidf.densify(sparse_vectors(spark, data_dir), names)
    feats = review_features(spark, data_dir)
    joined = feats.join(dense, "reviewId", "left")
    return joined.withColumn("features", F.coalesce("features", tfidf.zero_weights(names)))



# Reference SQL (DuckDB) for sentence splitting.  RE2's \s lacks the
# vertical tab, so the white-space class is written out.

SENTENCES_SQL = r"""
WITH p AS (
  SELECT reviewId,
         list_filter(
           list_transform(regexp_split_to_array(coalesce(reviewText, ''),
                                                '[.!?]+(?:[ \t\n\v\f\r]+|$)'),
                          lambda s: regexp_replace(s, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')),
           lambda s: s <> '') AS parts
  FROM (""" + reviews.NUMBERED_REVIEWS_SQL + r""")),
q AS (SELECT reviewId, CASE WHEN len(parts) = 0 THEN [''] ELSE parts END AS parts FROM p)
SELECT reviewId, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS sentence FROM q
"""


def author_style_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen author and review year: reviews, mean polarity, mean
    subjectivity, mean helpful rate and mean stars.

    Shows whether an author's style is stable enough to attribute older
    reviews.  No ids are needed, so the chosen rows are scored in place and
    grouped by (author, year) with partial aggregation: no numbering
    shuffle.  Rows without a review day are left out.
    """
    flagged = reviews.chosen_flagged(spark, data_dir).where(
        F.col("_chosen") & F.col("unixReviewTime").isNotNull()
    )
    # Rows at one place in the dump are copies of each other, so it serves as key.
    place = F.struct("src_file", "src_line").alias("_place")
    scored = sentiment.with_sentiment(
        flagged.select("reviewerID", "helpful", "overall", "unixReviewTime", "reviewText", place),
        tables.lexicon(spark, data_dir),
        key="_place",
    )
    # The day in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    year = F.year(day).cast("int")
    return scored.groupBy(F.col("reviewerID").alias("reviewerId"), year.alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("avg_polarity").alias("mean_polarity"),
        F.avg("avg_subjectivity").alias("mean_subjectivity"),
        F.avg(helpful_rate(F.col("helpful"))).alias("mean_helpful_rate"),
        F.avg("overall").alias("mean_stars"),
    )

SELECTED_CORPUS_SQL = (
    "SELECT t.reviewId, t.text FROM (" + text_jobs.NORMALIZED_TEXT_SQL + ") t "
    "WHERE t.reviewId IN (SELECT reviewId FROM (" + reviews.TOP_AUTHOR_REVIEWS_SQL + "))"
)

VECTOR_TOKENS_SQL = (
    "WITH t AS (SELECT reviewId, regexp_extract_all(text, '\\w{2,}') AS toks FROM ("
    + SELECTED_CORPUS_SQL
    + """)),
e AS (SELECT reviewId, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT reviewId, pos, token FROM e
WHERE token NOT IN (SELECT word FROM stop_words WHERE list = 'long')"""
)

VOCABULARY_SQL = (
    "WITH s AS (SELECT token AS term, count(*) AS occurrences, count(DISTINCT reviewId) AS documents FROM ("
    + VECTOR_TOKENS_SQL
    + """) GROUP BY token)
SELECT term, CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS INTEGER) AS rank,
       occurrences, documents
FROM s ORDER BY occurrences DESC, term LIMIT 100"""
)

SMOOTH_TFIDF_SQL = (
    "WITH c AS (" + SELECTED_CORPUS_SQL + "), n AS (SELECT count(*) AS n FROM c), "
    "v AS (" + VOCABULARY_SQL + "), "
    "cnt AS (SELECT reviewId, token AS term, count(*) AS k FROM (" + VECTOR_TOKENS_SQL + ") "
    """WHERE token IN (SELECT term FROM v) GROUP BY ALL),
raw AS (SELECT cnt.reviewId, cnt.term,
               cnt.k * (ln((1 + n.n) / (1 + v.documents)) + 1) AS raw
        FROM cnt JOIN v USING (term), n),
nrm AS (SELECT reviewId, sqrt(sum(raw * raw)) AS nrm FROM raw GROUP BY ALL),
grid AS (SELECT c.reviewId, v.term FROM c, v)
SELECT g.reviewId,
       map_from_entries(list({'k': 'tfidf_' || g.term,
                              'v': coalesce(r.raw / nrm.nrm, 0.0)})) AS weights
FROM grid g
LEFT JOIN raw r ON r.reviewId = g.reviewId AND r.term = g.term
LEFT JOIN nrm ON nrm.reviewId = g.reviewId
GROUP BY g.reviewId"""
)

TRAIN_TEST_SPLIT_SQL = (
    "SELECT reviewId AS reviewid, CASE WHEN substr(md5('42:' || CAST(reviewId AS VARCHAR)), 1, 4) < 'b333' "
    "THEN 'train' ELSE 'test' END AS split FROM (" + reviews.TOP_AUTHOR_REVIEWS_SQL + ")"
)

CLASS_DISTRIBUTION_SQL = (
    "SELECT s.split, t.reviewerId AS reviewerid, count(*) AS rows FROM ("
    + reviews.TOP_AUTHOR_REVIEWS_SQL
    + ") t JOIN ("
    + TRAIN_TEST_SPLIT_SQL
    + ") s ON s.reviewid = t.reviewId GROUP BY ALL"
)

"""Sentence sentiment and the per-review feature row.

Two equivalent plans are provided:

* **in-row** (default): the lexicon, merged to one entry per word, is small
  and size-checked, so it becomes a plan literal and every review is split,
  tokenised and scored inside its own row with higher-order functions.
  There is no explode and no shuffle; the feature job is a single map stage
  however large the corpus is.
* **joined**: for a lexicon above ``settings.LITERAL_LOOKUP_LIMIT`` words,
  tokens are exploded and joined to the lexicon, then re-assembled per
  sentence and per review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings
from ..functions.sentences import at_least_one, sentence_pieces
from ..functions.sentiment import (
    TOKEN_PATTERN,
    Lexicon,
    is_negation,
    score_tokens,
    sentence_tokens,
)
from ..functions.text import lower_one_to_one
from ..functions.votes import has_vote_pair, helpful_rate
from ..schemas import FEATURE_COLUMNS
from .lookup import collect_bounded
from .partitioning import spread

SENTIMENT_COLUMNS = [
    "min_polarity",
    "max_polarity",
    "avg_polarity",
    "min_subjectivity",
    "max_subjectivity",
    "avg_subjectivity",
    "max_min_or_max_polarity",
    "magnitude_polarity",
]


def merge_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per word: words trimmed and lower-cased, scores averaged over
    a word's non-null entries, a missing subjectivity taken as 0."""
    word = F.lower(F.regexp_replace(F.col("word"), r"\A\s+|\s+\z", ""))
    return (
        lexicon.select(word.alias("word"), "polarity", "subjectivity", "intensity")
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.avg("polarity").alias("polarity"),
            F.coalesce(F.avg("subjectivity"), F.lit(0.0)).alias("subjectivity"),
            F.avg("intensity").alias("intensity"),
        )
    )


def load_lexicon(lexicon: DataFrame, limit: int = settings.LITERAL_LOOKUP_LIMIT) -> Lexicon | None:
    """The merged lexicon as a plan literal, or ``None`` when it is too large."""
    rows = collect_bounded(merge_lexicon(lexicon), limit)
    if rows is None:
        return None
    return Lexicon({r.word: (r.polarity, r.subjectivity, r.intensity) for r in rows})


def sentences(numbered: DataFrame, text: str = "reviewText", key: str = "reviewId") -> DataFrame:
    """One row per kept sentence (reviewId, pos, sentence), in text order.

    A review without a kept sentence gives one row (pos 0, '')."""
    staged = numbered.select(key, sentence_pieces(F.col(text)).alias("_pieces"))
    return staged.select(
        key, F.posexplode(at_least_one(F.col("_pieces"))).alias("pos", "sentence")
    ).withColumn("pos", F.col("pos").cast("int"))


def score_sentences(
    sents: DataFrame, lexicon: DataFrame, limit: int = settings.LITERAL_LOOKUP_LIMIT
) -> DataFrame:
    """(reviewId, pos, polarity, subjectivity) for every sentence row."""
    lex = load_lexicon(lexicon, limit)
    if lex is None:
        return score_sentences_joined(sents, merge_lexicon(lexicon))
    with_tokens = sents.withColumn("_tokens", sentence_tokens(F.col("sentence")))
    score = score_tokens(F.col("_tokens"), lex)
    return with_tokens.select(
        "reviewId",
        "pos",
        score.getField("polarity").alias("polarity"),
        score.getField("subjectivity").alias("subjectivity"),
    )


def score_sentences_joined(sents: DataFrame, merged: DataFrame) -> DataFrame:
    """The same scores by exploding tokens and joining the lexicon table.

    Used when the lexicon is too large to embed.  The hit rows are grouped
    per sentence and joined back, so sentences without a hit score (0, 0).
    """
    toks = sents.select(
        "reviewId",
        "pos",
        F.regexp_extract_all(lower_one_to_one(F.col("sentence")), F.lit(TOKEN_PATTERN), 0).alias(
            "_t"
        ),
    )
    exploded = toks.select(
        "reviewId",
        "pos",
        F.posexplode("_t").alias("_i", "token"),
        "_t",
    ).select(
        "reviewId",
        "pos",
        "token",
        F.get(F.col("_t"), F.col("_i") - 1).alias("prev"),
        F.get(F.col("_t"), F.col("_i") - 2).alias("prev2"),
    )
    hits_lex = merged.where(F.col("polarity").isNotNull()).select(
        F.col("word").alias("token"), F.col("polarity").alias("p0"), F.col("subjectivity").alias("s0")
    )
    int_lex = merged.where(F.col("intensity").isNotNull()).select(
        F.col("word").alias("prev"), F.col("intensity").alias("k")
    )
    hits = exploded.join(hits_lex, "token", "inner").join(int_lex, "prev", "left")
    k = F.col("k")
    p1 = F.when(k.isNotNull(), F.least(F.greatest(F.col("p0") * k, F.lit(-1.0)), F.lit(1.0))).otherwise(
        F.col("p0")
    )
    s1 = F.when(k.isNotNull(), F.least(F.greatest(F.col("s0") * k, F.lit(0.0)), F.lit(1.0))).otherwise(
        F.col("s0")
    )
    negated = is_negation(F.col("prev")) | (k.isNotNull() & is_negation(F.col("prev2")))
    p2 = F.when(negated, p1 * F.lit(-0.5)).otherwise(p1)
    per_sentence = hits.groupBy("reviewId", "pos").agg(
        F.avg(p2).alias("polarity"), F.avg(s1).alias("subjectivity")
    )
    return sents.select("reviewId", "pos").join(per_sentence, ["reviewId", "pos"], "left").select(
        "reviewId",
        "pos",
        F.coalesce("polarity", F.lit(0.0)).alias("polarity"),
        F.coalesce("subjectivity", F.lit(0.0)).alias("subjectivity"),
    )


def _summary(scores: Column, tol: float) -> Column:
    """One ordered fold over non-empty sentence scores giving min, max,
    mean, and both extreme-polarity variants."""
    first = F.get(scores, 0)
    init = F.struct(
        first.getField("polarity").alias("min_p"),
        first.getField("polarity").alias("max_p"),
        F.lit(0.0).alias("sum_p"),
        first.getField("subjectivity").alias("min_s"),
        first.getField("subjectivity").alias("max_s"),
        F.lit(0.0).alias("sum_s"),
        F.lit(0.0).alias("ext"),
        F.lit(0.0).alias("ext_compat"),
    )

    def step(acc: Column, x: Column) -> Column:
        p = x.getField("polarity")
        s = x.getField("subjectivity")
        ext = acc.getField("ext")
        ext_c = acc.getField("ext_compat")
        return F.struct(
            F.least(acc.getField("min_p"), p).alias("min_p"),
            F.greatest(acc.getField("max_p"), p).alias("max_p"),
            (acc.getField("sum_p") + p).alias("sum_p"),
            F.least(acc.getField("min_s"), s).alias("min_s"),
            F.greatest(acc.getField("max_s"), s).alias("max_s"),
            (acc.getField("sum_s") + s).alias("sum_s"),
            F.when(F.abs(p) - F.abs(ext) > F.lit(tol), p).otherwise(ext).alias("ext"),
            F.when(F.abs(p) - ext_c > F.lit(tol), p).otherwise(ext_c).alias("ext_compat"),
        )

    n = F.size(scores)

    def finish(acc: Column) -> Column:
        return F.struct(
            acc.getField("min_p").alias("min_polarity"),
            acc.getField("max_p").alias("max_polarity"),
            (acc.getField("sum_p") / n).alias("avg_polarity"),
            acc.getField("min_s").alias("min_subjectivity"),
            acc.getField("max_s").alias("max_subjectivity"),
            (acc.getField("sum_s") / n).alias("avg_subjectivity"),
            acc.getField("ext").alias("ext"),
            acc.getField("ext_compat").alias("ext_compat"),
        )

    return F.aggregate(scores, init, step, finish)


def _sentiment_columns(summary: str, compat: bool) -> list[Column]:
    s = F.col(summary)
    ext = s.getField("ext_compat" if compat else "ext")
    return [
        s.getField("min_polarity").alias("min_polarity"),
        s.getField("max_polarity").alias("max_polarity"),
        s.getField("avg_polarity").alias("avg_polarity"),
        s.getField("min_subjectivity").alias("min_subjectivity"),
        s.getField("max_subjectivity").alias("max_subjectivity"),
        s.getField("avg_subjectivity").alias("avg_subjectivity"),
        ext.alias("max_min_or_max_polarity"),
        F.abs(ext).alias("magnitude_polarity"),
    ]


def with_sentiment(
    df: DataFrame,
    lexicon: DataFrame | Lexicon,
    text: str = "reviewText",
    key: str | None = "reviewId",
    compat: bool = False,
    tol: float = settings.POLARITY_TOLERANCE,
    limit: int = settings.LITERAL_LOOKUP_LIMIT,
) -> DataFrame:
    """Append the eight sentiment statistics of ``text`` to each row.

    With an embeddable lexicon every row is scored in place (a narrow map
    stage).  Otherwise the joined plan is used, which needs a unique ``key``.
    """
    lex = lexicon if isinstance(lexicon, Lexicon) else load_lexicon(lexicon, limit)
    if lex is None:
        if key is None:
            raise ValueError("the lexicon is too large to embed; give a unique key column")
        return _with_sentiment_joined(df, merge_lexicon(lexicon), text, key, compat, tol)
    staged = df.withColumn(
        "_sent_tokens",
        F.transform(sentence_pieces(F.col(text)), sentence_tokens),
    ).withColumn(
        "_scores", F.transform(F.col("_sent_tokens"), lambda toks: score_tokens(toks, lex))
    )
    # A text without a kept sentence scores as the one empty sentence (0, 0).
    zero = F.struct(F.lit(0.0).alias("polarity"), F.lit(0.0).alias("subjectivity"))
    scores = F.when(F.size("_scores") == 0, F.array(zero)).otherwise(F.col("_scores"))
    summarised = staged.withColumn("_scores", scores).withColumn(
        "_summary", _summary(F.col("_scores"), tol)
    )
    return summarised.select(
        *[F.col(c) for c in df.columns], *_sentiment_columns("_summary", compat)
    )


def _with_sentiment_joined(
    df: DataFrame, merged: DataFrame, text: str, key: str, compat: bool, tol: float
) -> DataFrame:
    sents = sentences(df.select(key, text), text=text, key=key)
    scored = score_sentences_joined(sents.withColumnRenamed(key, "reviewId"), merged)
    per_review = scored.groupBy("reviewId").agg(
        F.array_sort(F.collect_list(F.struct("pos", "polarity", "subjectivity"))).alias("_scores")
    )
    summary = per_review.select(
        F.col("reviewId").alias(key), _summary(F.col("_scores"), tol).alias("_summary")
    )
    return df.join(summary, key, "left").select(
        *[F.col(c) for c in df.columns], *_sentiment_columns("_summary", compat)
    )


def is_feature_eligible() -> Column:
    return (
        F.col("reviewerId").isNotNull()
        & F.col("stars").isNotNull()
        & has_vote_pair(F.col("helpful"))
    )


def scored_numbered(records: DataFrame, lex: Lexicon) -> DataFrame:
    """Every dump row numbered, with its sentiment statistics and the
    feature-eligibility flag ``_eligible``.  Text is scored right after the
    scan and kept only on ineligible rows (the rejects), so the numbering
    shuffle carries the eight statistics instead of the text."""
    from .records import number_reviews

    slim = spread(
        records.select("reviewerID", "helpful", "reviewText", "overall", "src_file", "src_line")
    )
    scored = with_sentiment(slim, lex, key=None)
    eligible = (
        F.col("reviewerID").isNotNull()
        & F.col("overall").isNotNull()
        & has_vote_pair(F.col("helpful"))
    )
    flagged = scored.withColumn("_eligible", eligible).withColumn(
        "reviewText", F.when(~F.col("_eligible"), F.col("reviewText"))
    )
    return number_reviews(flagged, carry=["_eligible", *SENTIMENT_COLUMNS])


def features_of_scored(numbered: DataFrame) -> DataFrame:
    return numbered.where(F.col("_eligible")).select(
        "reviewId",
        "reviewerId",
        helpful_rate(F.col("helpful")).alias("helpfulRate"),
        F.col("stars").cast("int").alias("stars"),
        *SENTIMENT_COLUMNS,
    ).select(*FEATURE_COLUMNS)


def rejects_of_scored(numbered: DataFrame) -> DataFrame:
    return rejected_reviews(
        numbered.where(~F.col("_eligible")).select(
            "reviewId", "reviewerId", "helpful", "reviewText", "stars"
        )
    )


def review_features_from_records(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The feature rows straight from dump records.

    With an embeddable lexicon the text is scored right after the scan, in
    as many tasks as the scan has splits, and only the eight statistics (not
    the text) travel through the numbering shuffle.  Otherwise the records
    are numbered first and scored with the joined plan.
    """
    from .records import number_reviews

    lex = load_lexicon(lexicon)
    if lex is None:
        return review_features(number_reviews(records), lexicon)
    return features_of_scored(scored_numbered(records, lex))


def review_features(
    numbered: DataFrame, lexicon: DataFrame, compat: bool = False
) -> DataFrame:
    """The twelve-column feature row of each eligible numbered review.

    Eligible: author and stars present, and a vote pair of at least two
    elements (see ``rejected_reviews`` for the others).
    """
    eligible = numbered.where(is_feature_eligible())
    base = eligible.select(
        "reviewId",
        "reviewerId",
        helpful_rate(F.col("helpful")).alias("helpfulRate"),
        F.col("stars").cast("int").alias("stars"),
        "reviewText",
    )
    scored = with_sentiment(base, lexicon, compat=compat)
    return scored.select(*FEATURE_COLUMNS)


def rejected_reviews(numbered: DataFrame) -> DataFrame:
    """Numbered reviews that cannot get a feature row, with the reason."""
    reason = (
        F.when(F.col("reviewerId").isNull(), F.lit("null_reviewer"))
        .when(F.col("stars").isNull(), F.lit("null_rating"))
        .otherwise(F.lit("bad_votes"))
    )
    return numbered.where(~is_feature_eligible()).withColumn("reason", reason)


def extreme_polarity_table(scores: DataFrame, compat: bool = True,
                           tol: float = settings.POLARITY_TOLERANCE) -> DataFrame:
    """Per review, the extreme polarity fold over its sentence scores in
    ``pos`` order (the sentence list of one review is bounded)."""
    per_review = scores.groupBy("reviewId").agg(
        F.array_sort(F.collect_list(F.struct("pos", "polarity", "subjectivity"))).alias("_s")
    )
    summary = per_review.select("reviewId", _summary(F.col("_s"), tol).alias("_summary"))
    ext = F.col("_summary").getField("ext_compat" if compat else "ext")
    return summary.select(
        "reviewId", ext.alias("max_min_or_max_polarity"), F.abs(ext).alias("magnitude_polarity")
    )

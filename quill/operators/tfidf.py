"""Term statistics and the two TF-IDF weightings.

*Ratio* TF-IDF (whole corpus): ``(count / doc_length) * ln(N / (df + 1))``
over every kept term, no normalisation.  *Smooth* TF-IDF (selected corpus):
``count * (ln((1 + N) / (1 + df)) + 1)`` over a fitted vocabulary, then
L2-normalised per document.  MLlib's ``IDF`` computes ``ln((N + 1) /
(df + 1))``, which is neither, so both are written as column arithmetic.

Everything stays in long form ``(reviewId, term, ...)`` until a caller asks
for maps or wide columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import settings
from ..functions.text import tokenize
from .lookup import collect_bounded, sent_if_small

FEATURE_PREFIX = "tfidf_"


def feature_name(term: Column) -> Column:
    return F.concat(F.lit(FEATURE_PREFIX), term)


def tokens(
    docs: DataFrame,
    stop_words: DataFrame,
    min_len: int = 1,
    text: str = "text",
    key: str = "reviewId",
    limit: int = settings.LITERAL_LOOKUP_LIMIT,
) -> DataFrame:
    """(key, pos, token): word tokens numbered from 0 in text order, then
    stop words dropped (the others keep their pos).

    A bounded stop-word list becomes an ``InSet`` literal; a larger one is
    applied with an anti-join.
    """
    exploded = docs.select(
        key, F.posexplode(tokenize(F.col(text), min_len)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))
    rows = collect_bounded(stop_words.select("word").distinct(), limit)
    if rows is not None:
        words = [r.word for r in rows]
        return exploded.where(~F.col("token").isin(words)) if words else exploded
    return exploded.join(
        stop_words.select(F.col("word").alias("token")).distinct(), "token", "left_anti"
    ).select(key, "pos", "token")


def kept_tokens(
    text: Column, stop_words: DataFrame, min_len: int = 1, limit: int = settings.LITERAL_LOOKUP_LIMIT
) -> Column | None:
    """The kept tokens of ``text`` as an array, computed inside the row, or
    ``None`` when the stop-word list is too large to embed."""
    rows = collect_bounded(stop_words.select("word").distinct(), limit)
    if rows is None:
        return None
    words = [r.word for r in rows]
    toks = tokenize(text, min_len)
    return F.filter(toks, lambda t: ~t.isin(words)) if words else toks


def ratio_counts(
    docs: DataFrame,
    stop_words: DataFrame,
    text: str = "text",
    key: str = "reviewId",
    limit: int = settings.LITERAL_LOOKUP_LIMIT,
) -> DataFrame:
    """(key, term, count, doc_length) for the ratio TF-IDF.

    The document length is the size of the row's kept-token array, known
    before the explode, so it rides along the term count instead of costing
    a window (and a shuffle) over each document.  Whole texts are dealt out by
    ``key``, which takes less room than their terms would, and grouping the
    terms by document again needs no further shuffle.
    """
    arr = kept_tokens(F.col(text), stop_words, 1, limit)
    if arr is None:
        toks = tokens(docs, stop_words, 1, text, key, limit)
        counts = term_counts(toks, key)
        lengths = doc_lengths(toks, key).withColumnRenamed("length", "doc_length")
        return counts.join(lengths, key, "inner")
    # The array is materialised and sized before the explode; sizing it in
    # the same projection as the explode would re-tokenise once per token.
    staged = docs.select(key, text).repartition(key).select(key, arr.alias("_kept")).select(
        key, "_kept", F.size("_kept").alias("doc_length")
    )
    exploded = staged.select(key, "doc_length", F.explode("_kept").alias("term"))
    return exploded.groupBy(key, "term", "doc_length").agg(F.count(F.lit(1)).alias("count"))


def ratio_weights(
    counts: DataFrame, n_docs: int, key: str = "reviewId", frequencies: DataFrame | None = None
) -> DataFrame:
    """Add doc_freq and weight to (key, term, count, doc_length) rows.

    The term's document count is joined back on the term.  Terms of a single document,
    a large part of any vocabulary, aren't joined.  The others are broadcast unless
    there are very many; then the join shuffles, and adaptive execution splits hot
    terms.  With ``frequencies`` (term, docs) given, the counts are used once and
    never stored; else they are written to the shared folder and counted there.
    """
    if frequencies is None:
        counts = counts.checkpoint()
        frequencies = doc_frequencies(counts)
    shared = frequencies.where("docs > 1").select("term", F.col("docs").alias("_docs")).checkpoint()
    joined = counts.join(sent_if_small(shared), "term", "left").withColumn("doc_freq", F.coalesce("_docs", F.lit(1)))
    weight = (F.col("count") / F.col("doc_length")) * F.log(
        F.lit(float(n_docs)) / (F.col("doc_freq") + 1)
    )
    return joined.select(
        key,
        "term",
        F.col("count").cast("bigint").alias("count"),
        F.col("doc_length").cast("bigint").alias("doc_length"),
        F.col("doc_freq").cast("bigint").alias("doc_freq"),
        weight.alias("weight"),
    )


def term_counts(toks: DataFrame, key: str = "reviewId") -> DataFrame:
    """(key, term, count); partial aggregation combines on the map side."""
    return toks.groupBy(key, F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("count")
    )


def doc_lengths(toks: DataFrame, key: str = "reviewId") -> DataFrame:
    return toks.groupBy(key).agg(F.count(F.lit(1)).alias("length"))


def doc_frequencies(counts: DataFrame) -> DataFrame:
    """Documents per term.  Grouping (not a window over term) keeps a very
    common term's posting list out of any single task."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))


def sparse_vectors(weights: DataFrame, key: str = "reviewId") -> DataFrame:
    """(key, weights map) with 'tfidf_' + term -> weight; one document's
    entries are bounded by its text."""
    return weights.groupBy(key).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(feature_name(F.col("term")), F.col("weight"))))
        ).alias("weights")
    )


def qualifying_weights(
    vectors: DataFrame,
    threshold: float = settings.FEATURE_THRESHOLD,
    tol: float = settings.FEATURE_TOLERANCE,
    key: str = "reviewId",
) -> DataFrame:
    """(key, name, weight) entries with ``weight - threshold > tol`` whose
    name holds no '__' (tested literally, not with LIKE)."""
    entries = vectors.select(key, F.explode("weights").alias("name", "weight"))
    return qualifying(entries, threshold, tol)


def qualifying(
    entries: DataFrame,
    threshold: float = settings.FEATURE_THRESHOLD,
    tol: float = settings.FEATURE_TOLERANCE,
) -> DataFrame:
    """The same rule for rows that already hold one ``name`` and ``weight`` each."""
    return entries.where(
        (F.col("weight") - F.lit(threshold) > F.lit(tol)) & ~F.col("name").contains("__")
    )


def _best_case(share: Column, n_docs: int, threshold: float, tol: float) -> Column:
    """Whether a term with this share of a document's tokens passes if no other document has it."""
    return share * F.log(F.lit(float(n_docs)) / 2) - F.lit(threshold) > F.lit(tol)


def text_if_qualifying(
    text: Column,
    stop_words: DataFrame,
    n_docs: int,
    threshold: float = settings.FEATURE_THRESHOLD,
    tol: float = settings.FEATURE_TOLERANCE,
) -> Column:
    """``text``, or NULL where no term's weight can pass the threshold in a corpus of ``n_docs``.

    Each distinct term takes at least one token, which bounds the most frequent
    one's share.  With too many stop words to embed, every text is kept.
    """
    if kept_tokens(text, stop_words) is None:
        return text

    def possible(kept: Column) -> Column:
        most = F.size(kept) - F.size(F.array_distinct(kept)) + 1
        return (F.size(kept) > 0) & _best_case(most / F.size(kept), n_docs, threshold, tol)

    # As elements of arrays the text and its tokens are made once, though they are used repeatedly.
    found = F.filter(F.array(text), lambda t: F.exists(F.array(kept_tokens(t, stop_words)), possible))
    return F.get(found, F.lit(0))


def possibly_qualifying(
    counts: DataFrame,
    n_docs: int,
    threshold: float = settings.FEATURE_THRESHOLD,
    tol: float = settings.FEATURE_TOLERANCE,
) -> DataFrame:
    """The (key, term, count, doc_length) rows whose weight can pass the threshold, however rare the term."""
    return counts.where(_best_case(F.col("count") / F.col("doc_length"), n_docs, threshold, tol))


def select_features(qualifying: DataFrame) -> DataFrame:
    return qualifying.select("name").distinct()


def zero_weights(features: DataFrame) -> Column:
    """A map of every ``name`` in ``features``, in name order, to 0.0.

    It is a scalar subquery, so any number of names stays out of the plan.
    """
    names = features.agg(F.array_sort(F.collect_set("name")).alias("names"))
    return names.select(F.map_from_arrays("names", F.transform("names", lambda n: F.lit(0.0)))).scalar()


def densify(vectors: DataFrame, features: DataFrame, key: str = "reviewId", source: str = "weights") -> DataFrame:
    """(key, features map): every ``name`` in ``features``, in name order, mapped
    to the document's weight, or 0.0 when absent; no other names."""
    own = F.map_zip_with(
        "_zeros", source, lambda k, zero, v: F.when(zero.isNotNull(), F.coalesce(v, zero))
    )
    return vectors.withColumn("_zeros", zero_weights(features)).select(
        key, F.map_filter(own, lambda k, v: v.isNotNull()).alias("features")
    )


def wide_table(dense: DataFrame, features: list[str], key: str = "reviewId") -> DataFrame:
    """The dense maps as one non-null double column per feature, in name order."""
    values = dense.select(key, F.map_values("features").alias("_values"))
    return values.select(
        key, *[F.coalesce(F.get("_values", F.lit(i)), F.lit(0.0)).alias(n) for i, n in enumerate(sorted(features))]
    )


def dense_maps(wide: DataFrame, features: list[str], key: str = "reviewId") -> DataFrame:
    """The rows of a stored ``wide_table`` with their columns as the map ``features``, in name order."""
    names = sorted(features)
    values = F.array(*[F.col(f"`{n}`") for n in names]).cast("array<double>")
    return wide.select(key, F.map_from_arrays(F.lit(names).cast("array<string>"), values).alias("features"))


def wide_columns(features: list[str], source: str = "features") -> list[Column]:
    """One non-null double column per feature, in name order, from a map."""
    m = F.col(source)
    return [F.coalesce(F.try_element_at(m, F.lit(n)), F.lit(0.0)).alias(n) for n in sorted(features)]


def fit_vocabulary(
    toks: DataFrame, max_features: int = settings.MAX_FEATURES, key: str = "reviewId"
) -> DataFrame:
    """(term, rank, occurrences, documents): the ``max_features`` terms with
    the most occurrences, ties to the smaller term.  The top-k keeps only
    ``max_features`` rows per task before the final merge."""
    stats = (
        term_counts(toks, key)
        .groupBy("term")
        .agg(F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    )
    ordering = [F.col("occurrences").desc(), F.col("term").asc()]
    top = stats.orderBy(*ordering).limit(max_features)
    return top.select(
        "term",
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("documents").cast("bigint").alias("documents"),
    )


def smooth_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """(term, idf) with ``ln((1 + N) / (1 + df)) + 1``."""
    return vocabulary.select(
        "term",
        (F.log(F.lit(float(1 + n_docs)) / (F.col("documents") + 1)) + 1).alias("idf"),
    )


def tfidf_smooth(
    docs: DataFrame,
    toks: DataFrame,
    idf: DataFrame,
    key: str = "reviewId",
) -> DataFrame:
    """(key, weights map) for every document in ``docs``, each vocabulary
    term present (zeros included), L2-normalised over the vocabulary.

    ``idf`` is bounded by the vocabulary size, so it is broadcast; documents
    without a vocabulary term keep an all-zero row through the left join.
    """
    vocab_terms = sorted(r.term for r in idf.select("term").collect())
    counts = term_counts(toks.join(F.broadcast(idf.select(F.col("term").alias("token"))), "token", "left_semi"), key)
    raw = counts.join(F.broadcast(idf), "term", "inner").select(
        key, "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    per_doc = raw.groupBy(key).agg(
        F.collect_list(F.struct(feature_name(F.col("term")).alias("k"), "raw")).alias("_raw"),
        F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"),
    )
    norm = F.col("_norm")
    present = F.map_from_entries(
        F.transform(
            F.col("_raw"),
            lambda e: F.struct(
                e.getField("k"),
                F.when(norm == 0, F.lit(0.0)).otherwise(e.getField("raw") / norm),
            ),
        )
    )
    full = docs.select(key).join(per_doc.select(key, present.alias("_present")), key, "left")
    # Every vocabulary name, in name order, with the document's value or 0.0.
    # map_zip_with merges the two maps by hashing, once per document.
    names = [FEATURE_PREFIX + t for t in vocab_terms]
    if not names:
        return full.select(key, F.create_map().cast("map<string,double>").alias("weights"))
    zeros = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(0.0) for _ in names]))
    empty = F.create_map().cast("map<string,double>")
    merged = F.map_zip_with(
        zeros, F.coalesce(F.col("_present"), empty), lambda k, zero, v: F.coalesce(v, zero)
    )
    return full.select(key, merged.alias("weights"))

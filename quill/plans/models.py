"""Model jobs: train, evaluate, compare feature sets, predict, tune."""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..functions.text import normalize_text
from ..functions.votes import helpful_rate
from ..ml import registry
from ..ml.author_model import FEATURE_SETS, AuthorModel, assembled, train, training_set
from ..operators import authors, bootstrap, feed, metrics, records, sentiment
from ..operators.training import split_label
from ..schemas import FEATURE_COLUMNS
from ..sources import tables
from . import features


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen authors' reviews with label, predictors, normalised text
    and split.  Bounded by k * hi rows, so it is persisted for reuse."""
    rows = features.selected_rows(spark, data_dir)
    return rows.select(
        *[F.col(c).alias(c.lower()) for c in FEATURE_COLUMNS],
        F.col("reviewerId").alias("label"),
        "text",
        split_label(F.col("reviewId")).alias("split"),
    ).checkpoint()


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stop_words(spark, data_dir, "long")


def train_and_save(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    reg_param: float = 0.01,
    max_iter: int = 100,
    use_tfidf: bool = True,
) -> tuple[str, DataFrame]:
    rows = labelled_rows(spark, data_dir)
    model = train(rows.where(F.col("split") == "train"), _long(spark, data_dir), use_tfidf, reg_param, max_iter)
    path = path or settings.run_dir(spark, "author-model")
    model.save(path)
    return path, rows


def train_author_model(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    reg_param: float = 0.01,
    max_iter: int = 100,
) -> DataFrame:
    """Train, save, reload, and return the reloaded model's test predictions.

    The model is saved at ``path``, a fresh run folder by default.
    """
    path, rows = train_and_save(spark, data_dir, path, reg_param=reg_param, max_iter=max_iter)
    model = AuthorModel.load(spark, path)
    test = rows.where(F.col("split") == "test")
    return model.predict(test, _long(spark, data_dir)).select("reviewid", "label", "prediction")


def evaluate_author_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Per-class figures and macro F1 of the saved model on the test rows,
    written as a table."""
    if model_path is None:
        model_path, rows = train_and_save(spark, data_dir)
    else:
        rows = labelled_rows(spark, data_dir)
    model = AuthorModel.load(spark, model_path)
    preds = model.predict(rows.where(F.col("split") == "test"), _long(spark, data_dir))
    result = metrics.with_macro_f1(metrics.class_metrics(preds))
    out = out or settings.run_dir(spark, "evaluation")
    result.write.parquet(out)
    return tables.load_table(spark, out)


def _feature_set_predictions(
    spark: SparkSession, data_dir: str, reg_param: float, max_iter: int
) -> dict[str, DataFrame]:
    """The test rows' predictions without and with TF-IDF features, on one shared split.

    Without a chosen author there are none."""
    rows = labelled_rows(spark, data_dir)
    long = _long(spark, data_dir)
    found = {}
    for name, use_tfidf in FEATURE_SETS.items():
        model = train(rows.where(F.col("split") == "train"), long, use_tfidf, reg_param, max_iter)
        if model.labels:
            found[name] = model.predict(rows.where(F.col("split") == "test"), long)
    return found


def compare_feature_sets(spark: SparkSession, data_dir: str, reg_param: float = 0.01,
                         max_iter: int = 100) -> DataFrame:
    """Macro F1 without and with TF-IDF features, on one shared split.

    Without a chosen author there are no rows."""
    results = []
    for name, preds in _feature_set_predictions(spark, data_dir, reg_param, max_iter).items():
        summary = metrics.macro_f1(metrics.class_metrics(preds)).first()
        results.append((name, preds.count(), float(summary.macro_f1)))
    return spark.createDataFrame(results, "feature_set string, test_rows bigint, macro_f1 double")


def feature_gain_interval(
    spark: SparkSession, data_dir: str, resamples: int = 1000, out: str | None = None, max_iter: int = 100
) -> DataFrame:
    """The gain in macro F1 that TF-IDF features bring, with its 95 % interval.

    Both models' predictions for the test rows are saved at ``out``, a fresh run folder by
    default.  Without a chosen author there are no rows."""
    found = _feature_set_predictions(spark, data_dir, 0.01, max_iter)
    plain, both = FEATURE_SETS
    if not found:
        return bootstrap.gain_interval(spark.createDataFrame([], f"label string, {plain} string, {both} string"), plain, both)
    first = found[plain].select("reviewid", "label", F.col("prediction").alias(plain))
    second = found[both].select("reviewid", F.col("prediction").alias(both))
    out = out or settings.run_dir(spark, "paired-predictions")
    first.join(second, "reviewid").write.parquet(out)
    return bootstrap.gain_interval(tables.load_table(spark, out), plain, both, resamples)


def anonymous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the anonymous texts, made as for training reviews:
    missing votes give a 0.0 rate, a missing rating 0 stars."""
    anon = tables.anonymous_reviews(spark, data_dir).withColumnRenamed("text_id", "reviewid")
    return predictor_rows(anon, tables.lexicon(spark, data_dir))


def predictor_rows(rows: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``reviewid``, the predictors and the normalised text of review records, and columns to ``keep``."""
    base = rows.select(
        F.col("reviewid").alias("reviewId"),
        F.coalesce(helpful_rate(F.col("helpful")), F.lit(0.0)).alias("helpfulRate"),
        F.coalesce(F.col("overall").cast("int"), F.lit(0)).alias("stars"),
        "reviewText",
        *keep,
    )
    return sentiment.with_sentiment(base, lexicon).select(
        F.col("reviewId").alias("reviewid"),
        *[F.col(c).alias(c.lower()) for c in FEATURE_COLUMNS if c not in ("reviewId", "reviewerId")],
        normalize_text(F.col("reviewText")).alias("text"),
        *keep,
    )


def predict_unseen_reviews(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           out: str | None = None) -> DataFrame:
    if model_path is None:
        model_path, _ = train_and_save(spark, data_dir)
    model = AuthorModel.load(spark, model_path)
    preds = model.predict(anonymous_rows(spark, data_dir), _long(spark, data_dir))
    result = preds.select(F.col("reviewid").alias("text_id"), "prediction")
    out = out or settings.run_dir(spark, "predictions")
    result.write.parquet(out)
    return tables.load_table(spark, out)


PARALLEL_FITS = 4
DEFAULT_GRID = [(0.01, 50, 50), (0.01, 50, 100), (0.1, 50, 100)]


def fold_of(key, k: int):
    """Fold 0..k-1 from an md5 of the key: disjoint, covering, and
    independent of partitioning."""
    digest = F.md5(F.concat(F.lit("fold:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(k))


def tune_author_model(
    spark: SparkSession,
    data_dir: str,
    grid: list[tuple[float, int, int]] | None = None,
    k: int = 3,
    out: str | None = None,
) -> DataFrame:
    """k-fold cross-validation over (reg_param, max_iter, max_features) on
    training rows only; the best setting is refitted on all of them and saved."""
    grid = grid or DEFAULT_GRID
    rows = labelled_rows(spark, data_dir)
    train_rows = rows.where(F.col("split") == "train").withColumn("_fold", fold_of(F.col("reviewid"), k))
    long = _long(spark, data_dir)

    def scores(part: tuple[int, int]) -> dict[tuple[int, int], float]:
        """Macro F1 on one fold of every setting with one vocabulary size, by setting and fold."""
        fold, size = part
        fitted = training_set(train_rows.where(F.col("_fold") != fold), long, max_features=size)
        held = assembled(train_rows.where(F.col("_fold") == fold), long, fitted.vocabulary).checkpoint()
        found = {}
        for i, (reg, iters, feats) in enumerate(grid):
            if feats == size:
                preds = fitted.fit(reg, iters).predict_assembled(held)
                found[i, fold] = float(metrics.macro_f1(metrics.class_metrics(preds)).first().macro_f1)
        return found

    # A learner's many short steps leave most of a cluster idle, so some models are fitted side by side.
    parts = [(fold, size) for size in dict.fromkeys(g[2] for g in grid) for fold in range(k)]
    with ThreadPool(min(PARALLEL_FITS, len(parts))) as pool:
        by_fold = {at: f1 for found in pool.map(inheritable_thread_target(spark)(scores), parts) for at, f1 in found.items()}
    results = [(*setting, sum(by_fold[i, fold] for fold in range(k)) / k) for i, setting in enumerate(grid)]
    best = max(range(len(results)), key=lambda i: (results[i][3], -i))
    reg, iters, feats, _ = results[best]
    model = train(train_rows.drop("_fold"), long, True, reg, iters, feats)
    model.save(out or settings.run_dir(spark, "tuned-model"))
    table = [(r[0], r[1], r[2], r[3], i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(
        table, "reg_param double, max_iter int, max_features int, macro_f1 double, best boolean"
    )


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed records of a known product, with file and time of arrival."""
    good = feed.classify_feed_lines(tables.feed_lines(spark, data_dir)).where(F.col("reason").isNull())
    return good.where(F.col("asin").isNotNull()).drop("reason", "line")


def _new_reviews(records: DataFrame, known: DataFrame, authors: list[str]) -> DataFrame:
    """The first record of every review by one of ``authors`` that isn't ``known``."""
    key = ["reviewerID", "asin"]
    new = records.where(F.col("reviewerID").isin(authors)).join(known.select(*key), key, "left_anti")
    first = F.min_by(F.struct(*new.columns), F.struct("file_time", "file_name", "line_no")).alias("first")
    named = new.groupBy(*key).agg(first).select("first.*")
    return named.withColumns({"reviewid": F.struct(*key), "label": F.col("reviewerID")})


def monitor_author_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How often the saved model names the author of newly delivered reviews, by day of arrival (UTC).

    Reviews that the dump holds in any version are left out: the model may know them.
    """
    if model_path is None:
        model_path, _ = train_and_save(spark, data_dir)
    model = AuthorModel.load(spark, model_path)
    new = _new_reviews(_delivered(spark, data_dir), tables.review_records(spark, data_dir), model.labels)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("file_time") / 86400).cast("int"))
    rows = predictor_rows(new.withColumn("arrival_day", day), tables.lexicon(spark, data_dir), ("label", "arrival_day"))
    judged = model.predict(rows.checkpoint(), _long(spark, data_dir))
    is_right = F.col("label") == F.col("prediction")
    return judged.groupBy("arrival_day").agg(
        F.count("*").alias("reviews"), F.count_if(is_right).alias("correct"), F.avg(is_right.cast("double")).alias("accuracy")
    )


def refresh_author_model(
    spark: SparkSession, data_dir: str, location: str | None = None, test_days: int = 14, max_iter: int = 100
) -> DataFrame:
    """Retrain the author model and publish it if it beats the published one on the newest reviews.

    ``location`` holds the published model; a first one is trained from the dump if
    there is none.  Deliveries of the last ``test_days`` days are the test; all before
    are merged into the dump, and authors are chosen and the model trained from that.
    """
    location = location or settings.run_dir(spark, "author-models")
    long, lexicon = _long(spark, data_dir), tables.lexicon(spark, data_dir)
    if registry.published(spark, location) is None:
        first, _ = train_and_save(spark, data_dir, f"{location}/{uuid.uuid4().hex}", max_iter=max_iter)
        registry.publish(spark, location, first)

    delivered = _delivered(spark, data_dir).checkpoint()
    newest = delivered.agg(F.max("file_time")).first()[0]
    is_test = F.col("file_time") > F.lit(newest) - F.expr(f"interval {int(test_days)} days")
    dump = feed.as_stored(records.dedupe_records(tables.review_records(spark, data_dir)))
    merged = feed.merge_feed(dump, delivered.where(~is_test)).checkpoint()
    chosen = authors.top_authors(authors.author_counts(feed.merged_author_rows(merged)))
    counted = merged.where(records.is_feature_row("reviewerID", "overall")).withColumn("label", F.col("reviewerID"))
    counted = counted.join(F.broadcast(chosen.select(F.col("reviewerId").alias("label"))), "label")
    rows = counted.withColumn("reviewid", F.struct("reviewerID", "asin"))
    retrained = train(predictor_rows(rows, lexicon, ("label",)).checkpoint(), long, max_iter=max_iter)
    path = f"{location}/{uuid.uuid4().hex}"
    retrained.save(path)

    models = {"published": AuthorModel.load(spark, location), "retrained": AuthorModel.load(spark, path)}
    both = sorted(set(models["published"].labels) & set(retrained.labels))
    found = []
    if retrained.labels:
        new = _new_reviews(delivered.where(is_test), merged, both)
        test = predictor_rows(new, lexicon, ("label",)).checkpoint()
        for name, model in models.items():
            score = metrics.macro_f1(metrics.class_metrics(model.predict(test, long))).first().macro_f1
            found.append((name, test.count(), float(score)))
        if found[1][2] > found[0][2]:
            registry.publish(spark, location, path)
    winner = max(found, key=lambda f: f[2], default=None)
    return spark.createDataFrame(
        [(*f, f is winner) for f in found], "model string, test_rows bigint, macro_f1 double, is_published boolean"
    )

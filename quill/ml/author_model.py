"""Multi-class author models on MLlib.

A model predicts a review's author from ten predictors (helpful rate,
stars and eight sentiment statistics) and, optionally, the smoothed TF-IDF
values over a vocabulary fitted on the training rows only.  The saved
model holds the MLlib pipeline, the label list, and the vocabulary with its
document counts and corpus size, so scoring new text never refits them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..operators import tfidf
from ..schemas import SENTIMENT_PREDICTORS
from . import registry

FEATURE_SETS = {"sentiment": False, "sentiment_tfidf": True}


@dataclass
class Vocabulary:
    """Fitted vocabulary TF-IDF: terms with document counts, and N."""

    terms: DataFrame  # term, documents (at most max_features rows)
    n_docs: int

    def idf(self) -> DataFrame:
        return tfidf.smooth_idf(self.terms, self.n_docs)

    def names(self) -> list[str]:
        return sorted(tfidf.FEATURE_PREFIX + r.term for r in self.terms.select("term").collect())


def fit_vocabulary(corpus: DataFrame, long_stops: DataFrame, max_features: int) -> Vocabulary:
    """Fit on (reviewid, text) rows: the top terms by occurrences and their
    document counts; N is the number of rows, empty texts included."""
    docs = corpus.select(F.col("reviewid").alias("reviewId"), "text")
    toks = tfidf.tokens(docs, long_stops, min_len=2)
    vocab = tfidf.fit_vocabulary(toks, max_features)
    rows = vocab.select("term", "documents").collect()
    spark = corpus.sparkSession
    terms = spark.createDataFrame(rows, "term string, documents bigint")
    return Vocabulary(terms, docs.count())


def tfidf_values(corpus: DataFrame, long_stops: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(reviewid, tfidf array in name order) for every corpus row."""
    docs = corpus.select(F.col("reviewid").alias("reviewId"), "text")
    toks = tfidf.tokens(docs, long_stops, min_len=2)
    weights = tfidf.tfidf_smooth(docs, toks, vocab.idf())
    # The weights map holds every vocabulary name in name order.
    return weights.select(F.col("reviewId").alias("reviewid"), F.map_values("weights").alias("_tfidf"))


def assemble(rows: DataFrame, tfidf_rows: DataFrame | None) -> DataFrame:
    """Add the ``features`` vector: the ten predictors, then TF-IDF values."""
    base = F.array(*[F.col(c).cast("double") for c in SENTIMENT_PREDICTORS])
    if tfidf_rows is None:
        return rows.withColumn("features", array_to_vector(base))
    joined = rows.join(tfidf_rows, "reviewid", "left")
    return joined.withColumn("features", array_to_vector(F.concat(base, F.col("_tfidf")))).drop("_tfidf")


def assembled(rows: DataFrame, long_stops: DataFrame, vocab: Vocabulary | None) -> DataFrame:
    """``rows`` with their ``features`` vector, with TF-IDF values if there is a vocabulary."""
    return assemble(rows, tfidf_values(rows, long_stops, vocab) if vocab else None)


@dataclass
class AuthorModel:
    pipeline: PipelineModel | None  # None if there was no author to learn
    labels: list[str]
    vocabulary: Vocabulary | None

    def predict(self, rows: DataFrame, long_stops: DataFrame) -> DataFrame:
        """Rows need reviewid, the ten predictors and normalised ``text``;
        adds ``prediction`` (an author of the training labels).  A model
        without authors predicts no row."""
        return self.predict_assembled(assembled(rows, long_stops, self.vocabulary))

    def predict_assembled(self, rows: DataFrame) -> DataFrame:
        """The same for rows that already have their ``features`` vector."""
        if self.pipeline is None:
            return rows.drop("features").where(F.lit(False)).withColumn("prediction", F.lit(None).cast("string"))
        scored = self.pipeline.transform(rows)
        return scored.drop("features", "rawPrediction", "probability", "prediction_index").withColumnRenamed(
            "prediction_label", "prediction"
        )

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        if self.pipeline is not None:
            self.pipeline.save(f"{path}/pipeline")
        meta = {"labels": self.labels, "n_docs": self.vocabulary.n_docs if self.vocabulary else None}
        spark.createDataFrame([(json.dumps(meta),)], "value string").write.text(
            f"{path}/meta"
        )
        if self.vocabulary is not None:
            self.vocabulary.terms.write.parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AuthorModel:
        """The model saved at ``path``, or the one published there."""
        path = registry.published(spark, path) or path
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        vocab = None
        if meta["n_docs"] is not None:
            terms = spark.read.parquet(f"{path}/vocabulary")
            vocab = Vocabulary(spark.createDataFrame(terms.collect(), terms.schema), meta["n_docs"])
        pipeline = PipelineModel.load(f"{path}/pipeline") if meta["labels"] else None
        return cls(pipeline, meta["labels"], vocab)


@dataclass
class TrainingSet:
    """Rows made ready for the learner; models with different settings can share them."""

    rows: DataFrame | None  # features, label_index; None if there was no author to learn
    labels: list[str]
    vocabulary: Vocabulary | None

    def fit(self, reg_param: float = 0.01, max_iter: int = 100) -> AuthorModel:
        if self.rows is None:
            return AuthorModel(None, [], None)
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label_index",
            predictionCol="prediction_index",
            family="multinomial",
            regParam=reg_param,
            maxIter=max_iter,
        )
        to_label = IndexToString(inputCol="prediction_index", outputCol="prediction_label", labels=self.labels)
        return AuthorModel(PipelineModel(stages=[lr.fit(self.rows), to_label]), self.labels, self.vocabulary)


def training_set(
    rows: DataFrame, long_stops: DataFrame, use_tfidf: bool = True, max_features: int = settings.MAX_FEATURES
) -> TrainingSet:
    """Labelled rows (reviewid, label, predictors, text) for the learner.  The
    vocabulary and IDF are fitted on these rows only."""
    # One label for each author.
    labels = [r.label for r in rows.select("label").distinct().orderBy("label").collect()]
    if not labels:
        return TrainingSet(None, [], None)
    vocab = fit_vocabulary(rows, long_stops, max_features) if use_tfidf else None
    indexer = StringIndexerModel.from_labels(labels, inputCol="label", outputCol="label_index")
    # The learner reads its rows many times.
    indexed = indexer.transform(assembled(rows, long_stops, vocab)).select("features", "label_index").checkpoint()
    return TrainingSet(indexed, labels, vocab)


def train(
    rows: DataFrame,
    long_stops: DataFrame,
    use_tfidf: bool = True,
    reg_param: float = 0.01,
    max_iter: int = 100,
    max_features: int = settings.MAX_FEATURES,
) -> AuthorModel:
    """Fit one model on labelled rows."""
    return training_set(rows, long_stops, use_tfidf, max_features).fit(reg_param, max_iter)

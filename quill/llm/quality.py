"""Quality classifier: hashed word n-grams, logistic regression, sparse scoring.

Features are words, punctuation runs, pairs of neighbouring tokens, and a mark
for each word that repeats the one before it.  The model is learnt from
labelled documents by follow-the-regularised-leader updates and applied to
each text as a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import linear, training, words

BITS = 20
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 12_000
_REPEAT = np.uint64(0x5BD1E995_9E3779B9)


def features(part: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, kinds, docs = part.tokens()
    hashes = part.hashes(starts, ends)
    near = docs[1:] == docs[:-1]
    pairs = words.mix(hashes[:-1] * np.uint64(3) + hashes[1:])[near]
    is_word = kinds == words.WORD
    word, owner = hashes[is_word], docs[is_word]
    again = owner[1:][(word[1:] == word[:-1]) & (owner[1:] == owner[:-1])]
    return (
        np.concatenate([docs, docs[1:][near], again]),
        np.concatenate([hashes, pairs, np.full(len(again), _REPEAT)]),
    )


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from up to ``limit`` documents that ``labels`` marks.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    Without a labelled document all weights are zero, and every text scores 0.5.
    """
    sample = training.labelled_sample(
        docs, labels, {"target": "quality"}, limit, features, BITS
    )

    def fit(table: pa.Table) -> pa.Table:
        rows = training.Sample(table, BITS)
        weights = linear.fit(rows, rows.target("target"), BITS, passes=4, alpha=2.0)
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    one = sample.withColumn("fit", F.lit(0)).groupBy("fit")
    fitted = one.applyInArrow(fit, "weights binary").collect()
    if not fitted:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.frombuffer(fitted[0].weights, np.float32)


def score(text: Column | str, weights: np.ndarray, docs: DataFrame) -> Column:
    """Probability that ``text`` is good; a null or empty text gets the model's bias.

    The weights have a fixed size and are sent once to each executor.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def apply(column: pa.Array) -> pa.Array:
        return pa.array(training.scored(column, features, BITS, sent.value), pa.float64())

    return F.arrow_udf(apply, "double")(text)

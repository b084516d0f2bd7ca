"""Toxicity by a classifier chain over labelled categories.

Categories are predicted in a fixed order.  Each category has a linear model
over hashed words and word beginnings, and every model after the first also
reads the probabilities of the categories before it.  During training those
probabilities are out-of-fold: a document's value comes from a model that
hasn't seen it, as will be the case for new documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import linear, training, words

BITS = 20
# Labelled documents that the chain is fitted on, at most.
TRAINING_ROWS = 12_000
FOLDS = 3
# Bytes of a word's beginning that make a feature, so that inflected forms of
# an offensive stem count together.
STEM_BYTES = 4
# No text is taken for toxic below this probability, however few examples there were.
LEAST_THRESHOLD = 0.2


def features(part: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, kinds, docs = part.tokens()
    is_word = kinds == words.WORD
    starts, ends, docs = starts[is_word], ends[is_word], docs[is_word]
    stems = words.mix(part.hashes(starts, np.minimum(starts + STEM_BYTES, ends)) + np.uint64(1))
    return np.concatenate([docs, docs]), np.concatenate([part.hashes(starts, ends), stems])


@dataclass(frozen=True)
class Chain:
    """Fitted categories in order, each with its weights and decision threshold.

    A model's last weight is its bias; the weights just before it belong to the
    probabilities of the earlier categories.
    """

    names: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]


def _linked(rows: linear.Rows, earlier: np.ndarray) -> linear.Rows:
    """``rows`` with the earlier categories' probabilities as further features."""
    if not earlier.shape[1]:
        return rows
    first = (1 << BITS) - earlier.shape[1]
    n, k = earlier.shape
    at = np.repeat(rows.bounds[1:], k)
    return linear.Rows(
        rows.bounds + k * np.arange(n + 1),
        np.insert(rows.index, at, np.tile(np.arange(first, first + k), n)),
        np.insert(rows.value, at, earlier.ravel().astype(np.float32)),
    )


def best_threshold(target: np.ndarray, score: np.ndarray) -> float:
    """The cut between scores with the highest F1, within limits; 1.0 without a positive row."""
    if not target.any():
        return 1.0
    order = np.argsort(-score, kind="stable")
    ranked = score[order]
    hits = np.cumsum(target[order])
    f1 = 2 * hits / (np.arange(1, len(ranked) + 1) + target.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores can't be told apart
    best = int(np.argmax(f1))
    below = ranked[best + 1] if best + 1 < len(ranked) else 0.0
    return max(LEAST_THRESHOLD, float((ranked[best] + below) / 2))


def _fold_fit(name: str, earlier: np.ndarray | None) -> Callable:
    """A task that fits one category without one fold, and scores that fold."""

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        left_out = key[0].as_py()
        rows = training.Sample(table, BITS, earlier)
        target = rows.target(name)
        fold = np.arange(len(rows)) % FOLDS
        used, own = np.flatnonzero(fold != left_out), np.flatnonzero(fold == left_out)
        model = linear.fit(rows.take(used), target[used], BITS, passes=5, alpha=4.0)
        found = {
            "weights": model if left_out == FOLDS else model[:0],
            "scores": rows.take(own).scores(model),
            "targets": target[own].astype(np.int8),
        }
        columns = {k: pa.array([v.tobytes()], pa.binary()) for k, v in found.items()}
        return pa.table({"fit": pa.array([left_out], pa.int32()), **columns})

    return fit


def train(
    docs: DataFrame, labels: DataFrame, categories: dict[str, str], limit: int = TRAINING_ROWS
) -> Chain:
    """Fit the chain on up to ``limit`` labelled documents.

    ``categories`` maps each name to a 0/1 SQL expression over ``labels``, in
    chain order; rows with a null category are not used.  The folds of a
    category are fitted side by side, each by one task over the bounded sample.
    A category without labelled rows scores 0.5 everywhere and rejects nothing.
    """
    sample = training.labelled_sample(docs, labels, categories, limit, features, BITS).checkpoint()
    # Fit FOLDS is the model to keep; the others score the fold that they leave out.
    fits = sample.withColumn("fit", F.explode(F.array(*map(F.lit, range(FOLDS + 1)))))
    weights, thresholds = [], []
    earlier: np.ndarray | None = None
    for name in categories:
        done = fits.groupBy("fit").applyInArrow(
            _fold_fit(name, earlier), "fit int, weights binary, scores binary, targets binary"
        )
        by_fit = {r.fit: r for r in done.collect()}
        if not by_fit:
            return Chain(
                tuple(categories),
                tuple(np.zeros((1 << BITS) + 1, np.float32) for _ in categories),
                tuple(1.0 for _ in categories),
            )
        total = sum(len(by_fit[f].targets) for f in range(FOLDS))
        unseen, target = np.zeros(total), np.zeros(total, np.int8)
        for f in range(FOLDS):
            unseen[f::FOLDS] = np.frombuffer(by_fit[f].scores)
            target[f::FOLDS] = np.frombuffer(by_fit[f].targets, np.int8)
        weights.append(np.frombuffer(by_fit[FOLDS].weights, np.float32))
        thresholds.append(best_threshold(target, unseen))
        column = unseen[:, None]
        earlier = column if earlier is None else np.hstack([earlier, column])
    return Chain(tuple(categories), tuple(weights), tuple(thresholds))


def categories(text: Column | str, chain: Chain, docs: DataFrame) -> Column:
    """A struct with each category's probability for ``text``.

    Null and empty texts are scored by the biases alone.  The chain has a fixed
    size and is sent once to each executor.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def apply(column: pa.Array) -> pa.Array:
        chain = sent.value
        found: list[list[np.ndarray]] = [[] for _ in chain.names]
        for part in words.texts(column):
            owners, hashes = features(part)
            rows = linear.hashed_rows(owners, hashes, len(part), BITS)
            earlier = np.zeros((len(part), 0))
            for i, model in enumerate(chain.weights):
                p = linear.scores(_linked(rows, earlier), model)
                earlier = np.hstack([earlier, p[:, None]])
                found[i].append(p)
        arrays = [pa.array(np.concatenate([np.zeros(0), *x]), pa.float64()) for x in found]
        return pa.StructArray.from_arrays(arrays, list(chain.names))

    kind = ", ".join(f"`{n}`: double" for n in chain.names)
    return F.arrow_udf(apply, f"struct<{kind}>")(text)


def is_toxic(scores: Column, chain: Chain, category: str) -> Column:
    """Whether ``category`` reaches the threshold that did best on unseen folds."""
    return scores[category] >= F.lit(chain.thresholds[chain.names.index(category)])

"""Sparse logistic regression on hashed features, fitted online.

Weights are learnt by follow-the-regularised-leader updates: every feature
keeps its gradient sum and squared-gradient sum, from which its weight follows
in closed form, and an L1 term keeps weights of uninformative features at
zero.  A model is one float32 vector of fixed length, so its size is bounded
by ``bits`` whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# The features of one row, and their values.
Row = tuple[np.ndarray, np.ndarray]


class Rows:
    """Sparse rows: row ``i`` has features ``index[bounds[i]:bounds[i+1]]``."""

    def __init__(self, bounds: np.ndarray, index: np.ndarray, value: np.ndarray) -> None:
        self.bounds, self.index, self.value = bounds, index, value

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[Row]:
        for start, end in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            yield self.index[start:end], self.value[start:end]


def hashed_rows(docs: np.ndarray, hashes: np.ndarray, n_docs: int, bits: int) -> Rows:
    """Rows of distinct hashed features, valued by damped frequency, unit length.

    ``docs`` tells the row of each hash.  A row without features is empty.
    """
    index = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    keys, counts = np.unique((docs.astype(np.int64) << bits) | index, return_counts=True)
    rows = keys >> bits
    bounds = np.searchsorted(rows, np.arange(n_docs + 1))
    value = np.log1p(counts)
    norm = np.sqrt(np.bincount(rows, value * value, minlength=n_docs))
    return Rows(bounds, keys & ((1 << bits) - 1), (value / norm[rows]).astype(np.float32))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def scores(rows: Rows, weights: np.ndarray) -> np.ndarray:
    """Sparse dot product of every row with ``weights``, plus the bias (last weight)."""
    n = len(rows)
    owner = np.repeat(np.arange(n), np.diff(rows.bounds))
    dots = np.bincount(owner, weights[rows.index] * rows.value, minlength=n)
    return sigmoid(dots + weights[-1])


def fit(
    rows: Iterable[Row],
    labels: np.ndarray,
    bits: int,
    passes: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.0,
) -> np.ndarray:
    """Weights after ``passes`` over the rows in their order.

    One row is looked at at a time, so ``rows`` needn't hold them all in one array.
    """
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weight(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(
            np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2)
        )

    for _ in range(passes):
        for (features, values), label in zip(rows, labels, strict=True):
            index = np.append(features, size - 1)
            value = np.append(values, 1.0)
            zs, ns = z[index], n[index]
            w = weight(zs, ns)
            p = 1.0 / (1.0 + np.exp(-min(max(float(w @ value), -35.0), 35.0)))
            gradient = (p - label) * value
            squared = gradient * gradient
            z[index] = zs + gradient - (np.sqrt(ns + squared) - np.sqrt(ns)) / alpha * w
            n[index] = ns + squared
    return weight(z, n).astype(np.float32)

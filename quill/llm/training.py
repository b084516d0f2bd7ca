"""Labelled samples of documents as sparse rows, for the linear classifiers."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import linear, words

# A feature function: documents -> (document, hash) of every feature occurrence.
Features = Callable[[words.Texts], tuple[np.ndarray, np.ndarray]]


def scored(column: pa.Array, features: Features, bits: int, weights: np.ndarray) -> np.ndarray:
    """One model's score of every text, a bounded chunk of text at a time."""
    found = [np.zeros(0)]
    for part in words.texts(column):
        docs, hashes = features(part)
        found.append(linear.scores(linear.hashed_rows(docs, hashes, len(part), bits), weights))
    return np.concatenate(found)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, str],
    limit: int,
    features: Features,
    bits: int,
) -> DataFrame:
    """Up to ``limit`` labelled documents as sparse rows.

    ``targets`` names each 0/1 target and its SQL expression over ``labels``; rows
    with a null target are not used, and a document labelled more than once
    takes the larger value.  The documents with the smallest hashes of
    ``doc_id`` are taken, so the sample doesn't depend on row order and grows
    into every part of the table alike.  Only the sample's ids are sent to
    every task; texts become features where they lie.
    """
    chosen = labels.select("doc_id", *[F.expr(e).cast("int").alias(n) for n, e in targets.items()])
    chosen = chosen.dropna().groupBy("doc_id").agg(*[F.max(n).alias(n) for n in targets])
    chosen = chosen.withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(limit)

    def encode(column: pa.Array) -> pa.Array:
        index, value = [], []
        for part in words.texts(column):
            for found, values in linear.hashed_rows(*features(part), len(part), bits):
                index.append(found.astype(np.uint32).tobytes())
                value.append(values.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(index, pa.binary()), pa.array(value, pa.binary())], ["index", "value"]
        )

    encoded = F.arrow_udf(encode, "struct<index: binary, value: binary>")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("_row", encoded("text"))
        .select("doc_id", "_order", *targets, "_row.index", "_row.value")
    )


class Sample:
    """The sparse rows of a labelled sample, in an order that doesn't depend on the table's.

    Rows are read where they lie in the table, because a copy of the whole sample would
    take more memory than fitting a model does.  ``earlier`` has a line of further values
    for each row, which belong to the features just below ``1 << bits``.
    """

    def __init__(self, table: pa.Table, bits: int, earlier: np.ndarray | None = None) -> None:
        keys = [(n, "ascending") for n in ("_order", "doc_id", "index")]
        self.table, self.bits = table, bits
        self.order = pa.compute.sort_indices(table, sort_keys=keys).to_numpy()
        self.earlier = np.zeros((len(table), 0)) if earlier is None else earlier

    def __len__(self) -> int:
        return len(self.order)

    def __iter__(self) -> Iterator[linear.Row]:
        index, value = self.table["index"], self.table["value"]
        k = self.earlier.shape[1]
        added = np.arange((1 << self.bits) - k, 1 << self.bits, dtype=np.uint32)
        for i, more in zip(self.order.tolist(), self.earlier.astype(np.float32), strict=True):
            found = np.frombuffer(index[i].as_buffer(), np.uint32)
            values = np.frombuffer(value[i].as_buffer(), np.float32)
            yield (np.append(found, added), np.append(values, more)) if k else (found, values)

    def target(self, name: str) -> np.ndarray:
        """A 0/1 target of every row."""
        return self.table[name].to_numpy()[self.order]

    def take(self, which: np.ndarray) -> Sample:
        """The given rows, in the given order."""
        taken = copy.copy(self)
        taken.order, taken.earlier = self.order[which], self.earlier[which]
        return taken

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """One model's score of every row."""
        found = np.zeros(len(self))
        for i, (index, value) in enumerate(self):
            row = linear.Rows(np.array([0, len(index)]), index, value)
            found[i] = linear.scores(row, weights)[0]
        return found

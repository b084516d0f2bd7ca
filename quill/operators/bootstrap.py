"""Whether one set of predictions is better than another by more than chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def macro_f1(label: np.ndarray, prediction: np.ndarray, rows: np.ndarray, classes: int) -> float:
    """Unweighted mean F1 over the classes that occur, for cells that stand for ``rows`` rows each."""
    same = label == prediction
    right = np.bincount(label[same], rows[same], classes)
    seen = np.bincount(label, rows, classes) + np.bincount(prediction, rows, classes)
    return float(np.mean(2 * right[seen > 0] / seen[seen > 0]))


def gain_interval(
    predictions: DataFrame, before: str, after: str, resamples: int = 1000, seed: int = 42, level: float = 0.95
) -> DataFrame:
    """(test_rows, gain, lower, upper): how much macro F1 rises from ``before`` to ``after``.

    ``predictions`` has the true ``label`` and both models' predictions.  The bounds hold the
    middle ``level`` of the gains of as many resamples, each of which draws as many rows as
    there are, with replacement.  Rows with equal label and predictions are interchangeable, so
    they are counted first, and a resample draws how often each such cell comes up.  Cells are
    far fewer than rows, and each resample has its own seed, so partitions don't matter.
    Without any row the result is empty.
    """
    columns = ["label", "before", "after"]
    named = predictions.select("label", F.col(before).alias("before"), F.col(after).alias("after"))
    cells = named.groupBy(*columns).count().orderBy(*columns).toPandas()
    spark = predictions.sparkSession
    if cells.empty:
        return spark.createDataFrame([], "test_rows bigint, gain double, lower double, upper double")
    codes, names = pd.factorize(cells[columns].to_numpy().ravel(), use_na_sentinel=False)
    label, first, second = codes.reshape(-1, 3).T
    count = cells["count"].to_numpy()

    def gain(rows: np.ndarray) -> float:
        return macro_f1(label, second, rows, len(names)) - macro_f1(label, first, rows, len(names))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            draws = (np.random.default_rng([seed, i]).multinomial(count.sum(), count / count.sum()) for i in batch["id"])
            yield pd.DataFrame({"gain": [gain(rows) for rows in draws]})

    gains = spark.range(resamples).mapInPandas(draw, "gain double")
    tail = (1 - level) / 2
    return gains.agg(
        F.lit(int(count.sum())).cast("bigint").alias("test_rows"),
        F.lit(gain(count)).alias("gain"),
        F.percentile("gain", F.lit(tail)).alias("lower"),
        F.percentile("gain", F.lit(1 - tail)).alias("upper"),
    )

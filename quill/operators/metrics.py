"""Classification metrics over (label, prediction) rows.

The classes are every value seen as a label or as a prediction.  Per class
``precision = tp / (tp + fp)``, ``recall = tp / (tp + fn)`` and
``f1 = 2tp / (2tp + fp + fn)``, each 0.0 when its denominator is 0.  The
summary figure is the *unweighted* mean of per-class F1 (MLlib's
``metricName='f1'`` weights by support, which is a different number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return predictions.groupBy(
        F.col(label).alias("label"), F.col(prediction).alias("prediction")
    ).agg(F.count(F.lit(1)).alias("count"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def class_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(class, tp, fp, fn, precision, recall, f1), one row per class.

    Built from the confusion counts (one row per label/prediction pair), so
    the prediction rows are aggregated once, map-side first."""
    cc = confusion_counts(predictions, label, prediction)
    per_label = cc.groupBy(F.col("label").alias("class")).agg(
        F.sum("count").alias("_labelled"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("_tp"),
    )
    per_pred = cc.groupBy(F.col("prediction").alias("class")).agg(F.sum("count").alias("_predicted"))
    joined = per_label.join(per_pred, "class", "full_outer")
    tp = F.coalesce(F.col("_tp"), F.lit(0)).cast("bigint")
    fn = (F.coalesce(F.col("_labelled"), F.lit(0)) - tp).cast("bigint")
    fp = (F.coalesce(F.col("_predicted"), F.lit(0)) - tp).cast("bigint")
    out = joined.select("class", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    return out.select(
        "class",
        "tp",
        "fp",
        "fn",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def macro_f1(metrics: DataFrame) -> DataFrame:
    """One row: the plain mean of per-class F1 and the number of classes."""
    return metrics.agg(
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("macro_f1"),
        F.count(F.lit(1)).alias("classes"),
    )


def with_macro_f1(metrics: DataFrame) -> DataFrame:
    """Per-class rows with the macro F1 repeated on each; the classes are
    bounded by the number of authors, so one window over them is cheap."""
    return metrics.withColumn("macro_f1", F.avg("f1").over(Window.partitionBy()))

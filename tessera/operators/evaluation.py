"""Classifier evaluation: confusion matrices, shares, accuracy and binary counts.

Every metric is one grouped aggregate over the predictions.  Cells with no
predictions are filled from a grid of the expected groups, so absent classes
show as 0 (counts) or null (ratios) instead of vanishing or dividing by zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.naive_bayes import BINARY


def _grid(spark: SparkSession, splits: Sequence[str], classes: Sequence[float]) -> DataFrame:
    rows = [(s, float(a), float(b)) for s in splits for a in classes for b in classes]
    return spark.createDataFrame(rows, "split string, label double, prediction double")


def confusion_matrix(preds: DataFrame, splits: Sequence[str],
                     classes: Sequence[float] = BINARY) -> DataFrame:
    """split, label, prediction and n for every cell of the grid, zeros included."""
    counts = preds.groupBy("split", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = _grid(preds.sparkSession, splits, classes)
    return (grid.join(counts, ["split", "label", "prediction"], "left")
            .select("split", "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def normalized_confusion(confusion: DataFrame) -> DataFrame:
    """Adds share: each cell over its (split, label) total; null when that total is 0."""
    total = F.sum("n").over(Window.partitionBy("split", "label"))
    return confusion.withColumn("share", F.try_divide(F.col("n").cast("double"),
                                                      F.when(total > 0, total)))


def accuracy_by_split(preds: DataFrame, splits: Sequence[str]) -> DataFrame:
    """split, n and accuracy (share with prediction == label); null accuracy when n is 0."""
    spark = preds.sparkSession
    per_split = preds.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    grid = spark.createDataFrame([(s,) for s in splits], "split string")
    return grid.join(per_split, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "accuracy")


def binary_counts(preds: DataFrame, positive: float = 0.0) -> DataFrame:
    """tp, fn, fp, tn with ``positive`` as the positive class, and accuracy from them."""
    pos_label, pos_pred = F.col("label") == positive, F.col("prediction") == positive
    counts = preds.agg(
        F.count_if(pos_label & pos_pred).alias("tp"), F.count_if(pos_label & ~pos_pred).alias("fn"),
        F.count_if(~pos_label & pos_pred).alias("fp"), F.count_if(~pos_label & ~pos_pred).alias("tn"))
    all_cells = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return counts.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                                      F.when(all_cells > 0, all_cells)))


def error_rate(preds: DataFrame) -> DataFrame:
    """n_rows and training_error, the share of rows whose prediction differs from the label."""
    return preds.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("training_error"))

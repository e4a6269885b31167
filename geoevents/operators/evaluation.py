"""Held-out evaluation of a classifier: per-class precision and recall, confusion counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row per (true label, prediction) pair that occurs, with its count."""
    return (scored.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("posts")))


def class_metrics(scored: DataFrame, labels: list[int], label_col: str = "label",
                  prediction_col: str = "prediction") -> DataFrame:
    """Support, predicted, correct, precision and recall for each listed label.

    Precision and recall are null when their divisor is 0.
    """
    truth = scored.groupBy(F.col(label_col).cast("bigint").alias("label")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col(prediction_col) == F.col(label_col), 1)).alias("correct"))
    predicted = scored.groupBy(F.col(prediction_col).cast("bigint").alias("label")).agg(
        F.count(F.lit(1)).alias("predicted"))
    spark = scored.sparkSession
    wanted = spark.createDataFrame([(int(x),) for x in labels], "label bigint")
    joined = wanted.join(truth, "label", "left").join(predicted, "label", "left")
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    pred = F.coalesce("predicted", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    return joined.select(
        "label", support.alias("support"), pred.alias("predicted"), correct.alias("correct"),
        F.when(pred > 0, correct / pred).alias("precision"),
        F.when(support > 0, correct / support).alias("recall"))

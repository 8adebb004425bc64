"""Classification metrics from confusion counts.

Metrics are computed from the table of (truth, prediction, count), which has at
most classes x classes rows per group, so the same code serves a batch job and
the running state of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, truth: str, pred: str, group: list[str] | None = None) -> DataFrame:
    """``(*group, truth, pred, n)``."""
    group = group or []
    return df.groupBy(*group, truth, pred).agg(F.count(F.lit(1)).alias("n"))


def metrics_from_confusion(conf: DataFrame, truth: str, pred: str, n: str = "n",
                           group: list[str] | None = None) -> DataFrame:
    """``(*group, n, accuracy, weighted_f1)`` from confusion counts.

    accuracy is the share of rows with prediction equal to truth. weighted_f1
    sums, over true classes c, (support_c / n) x 2 tp_c / (support_c +
    predicted_c); a class with no true positive scores 0.
    """
    group = group or []
    cnt = F.col(n)
    support = conf.groupBy(*group, F.col(truth).alias("_c")).agg(
        F.sum(cnt).alias("support"),
        F.sum(F.when(F.col(truth) == F.col(pred), cnt).otherwise(0)).alias("tp"))
    predicted = conf.groupBy(*group, F.col(pred).alias("_c")).agg(F.sum(cnt).alias("predicted"))
    per_class = support.join(predicted, [*group, "_c"], "left")
    f1 = F.when(F.col("tp") > 0, 2.0 * F.col("tp") /
                (F.col("support") + F.coalesce(F.col("predicted"), F.lit(0))))
    per_group = per_class.groupBy(*group).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("_correct"),
        F.sum(F.col("support") * F.coalesce(f1, F.lit(0.0))).alias("_wf1"))
    return per_group.select(*group, F.col("n").cast("bigint").alias("n"),
                            (F.col("_correct") / F.col("n")).alias("accuracy"),
                            (F.col("_wf1") / F.col("n")).alias("weighted_f1"))


def classification_metrics(df: DataFrame, truth: str, pred: str, group: list[str] | None = None) -> DataFrame:
    """Accuracy and weighted F1 of predictions against truth, per group."""
    return metrics_from_confusion(confusion_counts(df, truth, pred, group), truth, pred, "n", group)

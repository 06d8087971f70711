"""Evaluation metrics: single-pass aggregates, and an exact ranking score.

Each function returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.rounds import materialized


def regression_metrics(df: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """rows, r2 = 1 - SSE/SST (SST about the mean label) and rmse, in one scan."""
    err = F.col(prediction) - F.col(label)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(err * err).alias("sse"),
                 F.var_pop(F.col(label)).alias("var"))
    return agg.select(
        "rows",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("rows"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("rows"))).alias("rmse"),
    )


def error_rate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows and the share of rows whose prediction differs from the label."""
    wrong = F.coalesce(F.col(prediction) != F.col(label), F.lit(True)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(wrong).alias("error_rate"))


def split_regression_report(scored: DataFrame, is_train: str = "is_train", label: str = "label",
                            prediction: str = "prediction") -> DataFrame:
    """Split sizes and held-out r2 and rmse of a table scored on both splits, in one scan."""
    test = ~F.col(is_train)
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.count_if(F.col(is_train)).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.sum(F.when(test, err * err)).alias("sse"),
        F.var_pop(F.when(test, F.col(label))).alias("var"))
    return agg.select(
        "train_rows", "test_rows",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("test_rows"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("test_rows"))).alias("rmse"))


def split_error_report(scored: DataFrame, is_train: str = "is_train", label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Split sizes and the held-out misclassification rate, in one scan."""
    wrong = F.coalesce(F.col(prediction) != F.col(label), F.lit(True)).cast("double")
    return scored.agg(F.count_if(F.col(is_train)).alias("train_rows"),
                      F.count_if(~F.col(is_train)).alias("test_rows"),
                      F.avg(F.when(~F.col(is_train), wrong)).alias("error_rate"))


def ranking_auc(df: DataFrame, score: str, positive: Column, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, auc)``: the chance that a random positive row scores above a random negative one.

    Equal scores count half; a null score is below all others.  The result is
    exact: rows are counted by distinct score, the scores are sorted over many
    tasks, and the negatives below a score are its task's running count plus
    those of the tasks before.  ``auc`` is null where either kind is missing.
    """
    groups = list(groups)
    counts = df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    order = [*groups, F.col("score").asc_nulls_first()]
    parts = counts.repartitionByRange(*order).withColumn("task", F.spark_partition_id())
    parts = materialized(parts, "score-counts")
    tasks = parts.groupBy(*groups, "task").agg(F.sum("neg").alias("task_neg"))
    earlier = Window.partitionBy(*groups).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("task").alias("__task"),
                         F.coalesce(F.sum("task_neg").over(earlier), F.lit(0)).alias("before"))
    same = F.col("task") == F.col("__task")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    within = Window.partitionBy(*groups, "task").orderBy(F.col("score").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    wins = parts.join(tasks, same).withColumn("wins", F.col("pos") * (below + F.col("neg") / 2))
    return wins.groupBy(*groups).agg(
        F.try_divide(F.sum("wins"), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))

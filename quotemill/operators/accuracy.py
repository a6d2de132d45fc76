"""Classification metrics for price direction predictions, independent of trading returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotemill.operators.features import FUTURE_GROWTH
from quotemill.operators.ranking import reduce_in_order
from quotemill.operators.trades import filter_valid_scores

_SUM_COLUMNS = ("n_up", "n_down", "n_right", "squared_error")


def _merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge per-range aggregates. Each positive forms a concordant pair with every negative in a lower range."""
    negatives_below = F.sum("n_down").over(
        Window.partitionBy(*keys).orderBy(order)
    ) - col("n_down")
    adjusted = ranges.withColumn(
        "ordered_pairs",
        col("ordered_pairs") + col("n_up") * negatives_below.cast("double"),
    )
    return adjusted.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "ordered_pairs"))
    )


def compute_accuracy_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the positive rate, accuracy, Brier score and ROC AUC per group, for scores with a known outcome.

    A score of 0.5 or more predicts a price increase. The AUC is exact, with ties weighted 0.5, and is null
    unless both classes are present.
    """
    labelled = (
        filter_valid_scores(scored)
        .withColumn("up", col(FUTURE_GROWTH) > 1)
        .filter("up IS NOT NULL")
    )
    per_score = labelled.groupBy(*group_cols, "score").agg(
        expr("count_if(up) AS n_up"),
        expr("count_if(NOT up) AS n_down"),
        expr("count_if(up = (score >= 0.5)) AS n_right"),
        expr("sum(pow(score - int(up), 2)) AS squared_error"),
        expr("count_if(up) / 2 * count_if(NOT up) AS ordered_pairs"),
    )
    totals = reduce_in_order(per_score, group_cols, "score", _merge_score_ranges)
    return totals.withColumn("n_scores", expr("n_up + n_down")).selectExpr(
        *group_cols,
        "n_scores",
        "n_up / n_scores AS positive_share",
        "n_right / n_scores AS accuracy",
        "squared_error / n_scores AS brier_score",
        "try_divide(ordered_pairs, double(n_up) * n_down) AS roc_auc",
    )

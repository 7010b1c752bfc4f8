"""Evaluation metrics on held-out data, each returned as a single-row DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

# Number of score bins per unit of log-odds used for ranking, which gives at most 6,000 bins.
_STEPS = 100
_MAX_LOG_ODDS = 30


def accuracy(rows: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute the accuracy over rows with a non-null actual value."""
    return rows.where(isnotnull(actual)).selectExpr(
        "count(1) AS held_out", f"avg(int({actual} <=> {predicted})) AS accuracy"
    )


def squared_error(rows: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute the RMSE of the predictions and of the best constant baseline."""
    return rows.where(isnotnull(actual)).selectExpr(
        "count(1) AS held_out",
        f"sqrt(avg(pow({actual} - {predicted}, 2))) AS rmse",
        f"stddev_pop({actual}) AS constant_rmse",
    )


def ranking_quality(rows: DataFrame, truth: str, score: str) -> DataFrame:
    """Compute the area under the ROC curve (``auc``) from binned scores, counting ties as half."""
    log_odds_expr = f"coalesce(ln({score}) - ln(1 - {score}), sign({score} - 0.5) * {_MAX_LOG_ODDS})"
    bin_expr = f"floor({_STEPS} * least(greatest({log_odds_expr}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})) AS step"
    bin_counts = rows.groupBy(expr(bin_expr)).agg(
        expr(f"count_if({truth}) AS hits"), expr(f"count_if(NOT {truth}) AS misses")
    )
    ranked_bins = bin_counts.selectExpr(
        "*", "sum(misses) OVER (ORDER BY step) - misses / 2 AS below"
    )
    return ranked_bins.selectExpr(
        "coalesce(sum(hits + misses), 0) AS held_out",
        "coalesce(sum(hits), 0) AS positives",
        "try_divide(sum(hits * below), double(sum(hits)) * sum(misses)) AS auc",
    )

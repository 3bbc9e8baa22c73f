"""Logged forecasts of outside predictors, set against the measured traversals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from stopwise.evaluation.scores import (
    MODEL_COLUMN,
    evaluate_each,
    rank_models,
    with_actual,
)
from stopwise.functions.numeric import log_to_seconds
from stopwise.functions.statistics import correlation
from stopwise.sources.scratch import materialize


def filter_valid_forecasts(log: DataFrame) -> DataFrame:
    """The forecasts that have a value, in seconds. Repeats are still in."""
    seconds = log_to_seconds(col("pred_log")).alias("pred_sec")
    return log.filter("pred_log IS NOT NULL").select("row_id", MODEL_COLUMN, seconds)


def match_forecasts(rows: DataFrame, log: DataFrame) -> DataFrame:
    """One row per traversal and predictor that forecast it, with `actual_sec` and `pred_sec`."""
    return _join_forecasts(rows, filter_valid_forecasts(log).distinct())


def pivot_forecasts(
    rows: DataFrame, log: DataFrame, models: Mapping[str, str]
) -> DataFrame:
    """One row per traversal that any of the models forecast; `models` maps columns to models."""
    forecasts = filter_valid_forecasts(log).filter(
        col(MODEL_COLUMN).isin(*models.values())
    )
    columns = (
        F.max(when(col(MODEL_COLUMN) == model, col("pred_sec"))).alias(column)
        for column, model in models.items()
    )
    return _join_forecasts(rows, forecasts.groupBy("row_id").agg(*columns))


def rank_on_common_rows(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rank all logged predictors on the rows that every one of them forecast."""
    models = materialize(log.select(MODEL_COLUMN).distinct(), "models")
    coverage = match_forecasts(rows, log).withColumn(
        "n_models", expr("count(*) OVER (PARTITION BY row_id)")
    )
    return rank_models(
        evaluate_each(coverage.filter(col("n_models") == models.count()), models)
    )


def error_correlations(rows: DataFrame, log: DataFrame) -> DataFrame:
    """For each two predictors that share rows, the correlation of their signed errors."""
    errors = match_forecasts(rows, log).selectExpr(
        "row_id", MODEL_COLUMN, "pred_sec - actual_sec"
    )
    first, second = (errors.toDF("row_id", f"model_{side}", side) for side in "ab")
    pairs = first.join(second.hint("merge"), "row_id").filter("model_a < model_b")
    return pairs.groupBy("model_a", "model_b").agg(
        count("*").alias("n_rows"), correlation(col("a"), col("b")).alias("correlation")
    )


def _join_forecasts(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    # The log compresses so well that millions of its rows would pass for small enough to broadcast.
    return with_actual(rows).join(forecasts.hint("merge"), "row_id")

"""Evaluation metrics for predictions in seconds, at traversal and loop level.

Scored DataFrames must have `actual_sec` and `pred_sec`. Metrics are grouped by the `by` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from stopwise.functions import metrics
from stopwise.functions.numeric import clip, round_for_ranking
from stopwise.operators.quantiles import exact_quantiles
from stopwise.operators.summaries import histogram, with_rank
from stopwise.settings import TRAVEL_TIME
from stopwise.sources.literals import create_literal_df

MODEL_COLUMN = "model_name"
METRIC_COLUMNS = ("n_rows", "mae_s", "rmse_s", "mape_pct", "loop_mae_s", "n_loops")
# Loops with fewer scored rows are only fragments and are excluded from loop-level metrics.
MIN_LOOP_ROWS = 2
RESIDUAL_CHART_SEC = 200.0
RESIDUAL_CHART_BINS = 80


def with_actual(df: DataFrame) -> DataFrame:
    return df.withColumn("actual_sec", col(TRAVEL_TIME))


def with_error(scored: DataFrame) -> DataFrame:
    """Add the signed error `error_sec`, which is positive for overpredictions."""
    return scored.withColumn("error_sec", expr("pred_sec - actual_sec"))


def _aggregate_by_loop(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    actual_and_pred = col("actual_sec"), col("pred_sec")
    pct_error = metrics.percentage_error(*actual_and_pred)
    loop_totals = scored.groupBy(*by, "no_do").agg(
        count("*").alias("n_rows"),
        F.sum("actual_sec").alias("actual_total_sec"),
        F.sum("pred_sec").alias("pred_total_sec"),
        F.sum(metrics.absolute_error(*actual_and_pred)).alias("absolute"),
        F.sum(metrics.squared_error(*actual_and_pred)).alias("squared"),
        F.sum(metrics.symmetric_percentage_error(*actual_and_pred)).alias("symmetric"),
        F.sum(pct_error).alias("percentage"),
        count(pct_error).alias("n_percentages"),
    )
    return loop_totals.withColumn(
        "abs_error_sec", expr("abs(pred_total_sec - actual_total_sec)")
    )


def loop_errors(
    scored: DataFrame, by: Sequence[str] = (), min_rows: int = MIN_LOOP_ROWS
) -> DataFrame:
    """Return actual and predicted totals per loop, where systematic bias accumulates."""
    loops = _aggregate_by_loop(scored, by).filter(col("n_rows") >= min_rows)
    return loops.select(
        *by, "no_do", "n_rows", "actual_total_sec", "pred_total_sec", "abs_error_sec"
    )


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), min_rows: int = MIN_LOOP_ROWS
) -> DataFrame:
    """Compute traversal-level metrics and loop MAE from a single per-loop aggregation."""
    metric_exprs = (
        "coalesce(sum(n_rows), 0) AS n_rows",
        "sum(absolute) / sum(n_rows) AS mae_s",
        "sqrt(sum(squared) / sum(n_rows)) AS rmse_s",
        "try_divide(sum(percentage), sum(n_percentages)) AS mape_pct",
        "sum(symmetric) / sum(n_rows) AS smape_pct",
        f"avg(abs_error_sec) FILTER (WHERE n_rows >= {min_rows}) AS loop_mae_s",
        f"count_if(n_rows >= {min_rows}) AS n_loops",
    )
    return _aggregate_by_loop(scored, by).groupBy(*by).agg(*map(expr, metric_exprs))


def evaluate_each(scored: DataFrame, contestants: DataFrame) -> DataFrame:
    """Run `evaluate` by the first column of `contestants`, including keys with no scored rows."""
    key = contestants.columns[0]
    return contestants.join(evaluate(scored, [key]), key, "left").fillna(
        0, ["n_rows", "n_loops"]
    )


def unpivot_predictions(
    df: DataFrame, prediction_cols: Sequence[str], name_col: str = MODEL_COLUMN
) -> DataFrame:
    """Unpivot prediction columns into rows, with the source column name in `name_col`."""
    return df.unpivot(
        ["no_do", "actual_sec"], list(prediction_cols), name_col, "pred_sec"
    )


def evaluate_columns(df: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Run `evaluate` for several prediction columns on the same rows, in one shuffle."""
    model_names = create_literal_df(
        df.sparkSession, f"{MODEL_COLUMN} string", zip(prediction_cols)
    )
    return evaluate_each(unpivot_predictions(df, prediction_cols), model_names)


def loop_error_sort_key() -> Column:
    """Return a best-first sort key on loop MAE, the metric that matters for timetabling."""
    return round_for_ranking(col("loop_mae_s")).asc_nulls_last()


def with_best_flag(trials: DataFrame, trial_number_col: str) -> DataFrame:
    """Add `is_best` for the lowest loop MAE. Ties and nulls resolve to the lowest trial number."""
    ranked_df = with_rank(trials, loop_error_sort_key(), trial_number_col)
    return ranked_df.withColumn("is_best", expr("place = 1")).drop("place")


def rank_models(scores: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank models by loop MAE, breaking ties by name."""
    return with_rank(
        scores.select(MODEL_COLUMN, *extra_cols, *METRIC_COLUMNS),
        loop_error_sort_key(),
        MODEL_COLUMN,
    )


def with_lift(scores: DataFrame, baseline: str) -> DataFrame:
    """Add `lift_pct`: the percentage reduction in loop MAE relative to the `baseline` model."""
    baseline_mae = expr(
        f"max(IF({MODEL_COLUMN} = '{baseline}', loop_mae_s, NULL)) OVER ()"
    )
    return scores.withColumn(
        "lift_pct", 100 * (1 - try_divide("loop_mae_s", baseline_mae))
    )


def with_loop_mae_change(
    scores: DataFrame, variant_col: str, control: str
) -> DataFrame:
    """Add `loop_mae_change_s`: each row's loop MAE minus that of the control."""
    change_expr = (
        f"loop_mae_s - max(IF({variant_col} = '{control}', loop_mae_s, NULL)) OVER ()"
    )
    return scores.withColumn("loop_mae_change_s", expr(change_expr))


def segment_metrics(scored: DataFrame, by: str = MODEL_COLUMN) -> DataFrame:
    """Compute traversal-level MAE, median AE, RMSE, MAPE and sMAPE. Expects materialized input."""
    actual_and_pred = col("actual_sec"), col("pred_sec")
    means = scored.groupBy(by).agg(
        count("*").alias("n_rows"),
        metrics.mae(*actual_and_pred).alias("mae_s"),
        metrics.rmse(*actual_and_pred).alias("rmse_s"),
        metrics.mape(*actual_and_pred).alias("mape_pct"),
        metrics.smape(*actual_and_pred).alias("smape_pct"),
    )
    medians = median_absolute_error(scored, [by])
    return means.join(medians, by).select(
        *means.columns[:3], "median_ae_s", *means.columns[3:]
    )


def median_absolute_error(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median absolute error. Expects materialized input.

    A value near zero indicates target leakage.
    """
    error = metrics.absolute_error(col("actual_sec"), col("pred_sec"))
    return exact_quantiles(
        scored.withColumn("error", error), "error", {"median_ae_s": 0.5}, by
    )


def error_by_hour(scored: DataFrame, by: str = MODEL_COLUMN) -> DataFrame:
    """Compute the mean absolute error per departure hour."""
    return scored.groupBy(by, col("hour").cast("int").alias("hour")).agg(
        count("*").alias("n_rows"),
        metrics.mae(col("actual_sec"), col("pred_sec")).alias("mae_s"),
    )


def residual_histogram(scored: DataFrame, by: str = MODEL_COLUMN) -> DataFrame:
    """Bin the signed errors, clipping outliers into the outer bins. Expects materialized input."""
    error = clip(col("error_sec"), -RESIDUAL_CHART_SEC, RESIDUAL_CHART_SEC)
    residuals = with_error(scored).select(by, error.alias("value"))
    return histogram(residuals, by, lit(RESIDUAL_CHART_BINS)).withColumnRenamed(
        "n_values", "n_rows"
    )

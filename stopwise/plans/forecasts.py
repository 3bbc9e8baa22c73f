"""Jobs that evaluate and ensemble the logged forecasts of external models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopwise.evaluation import forecasts, scores
from stopwise.evaluation.scores import MODEL_COLUMN
from stopwise.functions.numeric import double
from stopwise.models import blending
from stopwise.plans.common import read_clean, read_split
from stopwise.quality.loops import complete_loop_rows, filter_test
from stopwise.settings import TEST_CUTOFF, VALIDATION_CUTOFF
from stopwise.sources.inputs import read_forecast_log, read_traversals
from stopwise.sources.reports import publish_ranking
from stopwise.sources.scratch import materialize, resolve_output_folder

# Models that also have forecasts for the validation period, and so can be ensembled.
MEMBERS = ("alder", "birch")


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged forecast to seconds and compute its error against the actual time."""
    matched = _with_forecasts(read_clean(spark, data_dir), data_dir)
    columns = ("row_id", MODEL_COLUMN, "no_do", "actual_sec", "pred_sec", "error_sec")
    return scores.with_error(matched).select(*columns)


def forecast_segment_metrics(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Compute each model's traversal-level test metrics, including loops with gaps."""
    matched = _with_forecasts(
        filter_test(read_split(spark, data_dir, test_cut)), data_dir
    )
    return scores.segment_metrics(_materialize_forecasts(matched))


def forecast_loop_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted total with the actual total for every complete loop."""
    matched = _with_forecasts(
        complete_loop_rows(read_traversals(spark, data_dir)), data_dir
    )
    return scores.loop_errors(matched, [MODEL_COLUMN])


def forecast_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
) -> DataFrame:
    """Rank all models by loop MAE on their common test rows and publish the ranking as CSV."""
    df = _read_complete_loops(spark, data_dir, test_cut)
    forecast_log = read_forecast_log(spark, data_dir)
    ranking = forecasts.rank_on_common_rows(df, forecast_log)
    return publish_ranking(
        ranking, resolve_output_folder(spark, output_dir), "forecast_leaderboard"
    )


def forecast_error_by_hour(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Compute each model's mean absolute error per departure hour on the complete test loops."""
    df = _read_complete_loops(spark, data_dir, test_cut)
    return scores.error_by_hour(_with_forecasts(df, data_dir))


def forecast_residual_histogram(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Bin each model's residuals on the complete test loops to show bias and spread."""
    df = _read_complete_loops(spark, data_dir, test_cut)
    return scores.residual_histogram(
        _materialize_forecasts(_with_forecasts(df, data_dir))
    )


def forecast_error_correlation(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Compute pairwise error correlations. Models with highly correlated errors blend poorly."""
    df = _read_complete_loops(spark, data_dir, test_cut)
    return forecasts.error_correlations(df, read_forecast_log(spark, data_dir))


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    validation_cut: date = VALIDATION_CUTOFF,
    test_cut: date = TEST_CUTOFF,
    members: Sequence[str] = MEMBERS,
) -> DataFrame:
    """Grid-search the two-model blend weight that minimizes loop MAE on the validation set."""
    validation, _ = _read_member_forecasts(
        spark, data_dir, validation_cut, test_cut, members
    )
    return blending.search_weights(validation, *members)


def blend_evaluation(
    spark: SparkSession,
    data_dir: str,
    validation_cut: date = VALIDATION_CUTOFF,
    test_cut: date = TEST_CUTOFF,
    members: Sequence[str] = MEMBERS,
) -> DataFrame:
    """Rank the blend tuned on the validation set against its two base models on the test set."""
    validation, test = _read_member_forecasts(
        spark, data_dir, validation_cut, test_cut, members
    )
    return blending.rank_blend(
        test, *members, blending.best_weight(validation, *members)
    )


def ridge_stacking(
    spark: SparkSession,
    data_dir: str,
    validation_cut: date = VALIDATION_CUTOFF,
    test_cut: date = TEST_CUTOFF,
    members: Sequence[str] = MEMBERS,
) -> DataFrame:
    """Fit a ridge stacking model on the validation forecasts and evaluate it on the test set."""
    validation, test = _read_member_forecasts(
        spark, data_dir, validation_cut, test_cut, members
    )
    stack = blending.RidgeStack.fit(validation, members)
    return scores.evaluate(test.withColumn("pred_sec", stack.prediction())).select(
        double(stack.intercept).alias("intercept"),
        *(
            double(weight).alias(f"weight_{name}")
            for name, weight in stack.weights.items()
        ),
        lit(stack.n_rows).cast("bigint").alias("n_fit_rows"),
        col("n_rows").alias("n_test_rows"),
        "mae_s",
        "loop_mae_s",
        "n_loops",
    )


def _read_complete_loops(spark: SparkSession, data_dir: str, since: date) -> DataFrame:
    return complete_loop_rows(read_traversals(spark, data_dir), since)


def _with_forecasts(df: DataFrame, data_dir: str) -> DataFrame:
    return forecasts.match_forecasts(df, read_forecast_log(df.sparkSession, data_dir))


def _materialize_forecasts(matched: DataFrame) -> DataFrame:
    return materialize(
        matched.select(MODEL_COLUMN, "actual_sec", "pred_sec"), "forecasts"
    )


def _read_member_forecasts(
    spark: SparkSession,
    data_dir: str,
    validation_cut: date,
    test_cut: date,
    members: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the validation and test rows of complete loops with a forecast from every member."""
    df = _read_complete_loops(spark, data_dir, validation_cut)
    forecast_log = read_forecast_log(spark, data_dir)
    pivoted = forecasts.pivot_forecasts(df, forecast_log, dict(zip(members, members)))
    common_rows = pivoted.dropna(subset=list(members))
    is_test = col("loop_start") >= test_cut
    return common_rows.filter(~is_test), common_rows.filter(is_test)

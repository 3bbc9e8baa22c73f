"""Daily error metrics for external models, updated as forecasts and actuals arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopwise.evaluation.forecasts import filter_valid_forecasts
from stopwise.evaluation.scores import MODEL_COLUMN
from stopwise.quality.cleaning import clean_traversals
from stopwise.settings import TRAVEL_TIME
from stopwise.sources.schemas import to_ddl
from stopwise.sources.tables import Table
from stopwise.streaming.runner import Pace, held, run_stream

_DAILY_COLUMNS = {
    MODEL_COLUMN: "string",
    "departure_date": "date",
    "n_rows": "bigint",
    "mae_s": "double",
    "rmse_s": "double",
    "bias_s": "double",
}


def track_forecast_errors(
    records_df: DataFrame, forecast_log_df: DataFrame, folder: str, pace: Pace
) -> DataFrame:
    """Join the two streams on `row_id`, in any arrival order, and track daily errors per model."""
    actuals_df = clean_traversals(records_df).selectExpr(
        "row_id", "date(departure_time) AS departure_date", TRAVEL_TIME
    )
    forecasts_df = filter_valid_forecasts(forecast_log_df).dropDuplicates(
        ["row_id", MODEL_COLUMN]
    )
    error_expr = f"pred_sec - {TRAVEL_TIME}"
    # Give each joined row the daily scores schema so that the same aggregation can merge both.
    errors_df = actuals_df.join(forecasts_df, "row_id").selectExpr(
        MODEL_COLUMN,
        "departure_date",
        "1L AS n_rows",
        f"abs({error_expr}) AS mae_s",
        f"abs({error_expr}) AS rmse_s",
        f"{error_expr} AS bias_s",
    )
    table = Table(
        records_df.sparkSession, f"{folder}/daily_errors", to_ddl(_DAILY_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with held(_merge_daily_scores(batch_df)) as scores_df:
            if not table.has(label):
                table.replace(
                    _merge_daily_scores(table.read().unionByName(scores_df)), label
                )

    run_stream(errors_df, write_batch, folder, pace)
    return table.read()


def _merge_daily_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy(MODEL_COLUMN, "departure_date").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows * mae_s) / sum(n_rows) AS mae_s"),
        expr("sqrt(sum(n_rows * rmse_s * rmse_s) / sum(n_rows)) AS rmse_s"),
        expr("sum(n_rows * bias_s) / sum(n_rows) AS bias_s"),
    )

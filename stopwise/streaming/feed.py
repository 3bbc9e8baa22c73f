"""Streaming jobs over the message feed. Each takes parsed messages and returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, try_divide

from stopwise.features.encoders import merge_totals
from stopwise.functions.times import epoch_minutes, start_of_hour
from stopwise.incremental.keyed import KeyedTable
from stopwise.incremental.ledger import Ledger
from stopwise.models.baseline import SegmentHourBaseline
from stopwise.operators.lookup import join_lookup
from stopwise.quality.cleaning import clean_traversals
from stopwise.quality.validation import InspectedRecords, with_verdict
from stopwise.settings import TRAVEL_TIME
from stopwise.sources.schemas import to_ddl
from stopwise.streaming.runner import Pace, append_stream, held, run_stream
from stopwise.traffic.congestion import congestion_index, with_anomalies

_MESSAGE_COLUMNS = ("message_id", "row_id", "segment_id", "departure_time")
_HOURLY_KEY_COLUMNS = {"segment_id": "string", "hour_start": "timestamp_ntz"}
_HOURLY_COLUMNS = {
    **_HOURLY_KEY_COLUMNS,
    "n_rows": "bigint",
    "total_sec": "double",
    "mean_sec": "double",
    "congestion_index": "double",
}


def validate_messages(messages_df: DataFrame, folder: str, pace: Pace) -> DataFrame:
    """Deduplicate and validate messages, appending each to the accepted or quarantine table."""
    validated_df = with_verdict(_deduplicate_messages(messages_df))
    output_tables = InspectedRecords(
        messages_df.sparkSession, folder, validated_df.schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with held(batch_df):
            output_tables.append(batch_df, label)

    run_stream(validated_df, write_batch, folder, pace)
    return output_tables.read()


def score_messages(
    messages_df: DataFrame, baseline: SegmentHourBaseline, folder: str, pace: Pace
) -> DataFrame:
    """Append a baseline prediction for each distinct message with a parseable departure time."""
    deduplicated_df = _deduplicate_messages(
        messages_df.select(*_MESSAGE_COLUMNS).dropna(subset=["departure_time"])
    )
    scored_df = baseline.predict(
        deduplicated_df.withColumn("hour", hour("departure_time")), "message_id"
    )
    predictions_df = scored_df.select(*_MESSAGE_COLUMNS, "pred_sec", "level")
    return append_stream(predictions_df, folder, "predictions", pace)


def alert_on_slow_messages(
    messages_df: DataFrame, norms_df: DataFrame, folder: str, pace: Pace
) -> DataFrame:
    """Append an alert for each clean message that is anomalously slow for its segment and hour."""
    slow_df = with_anomalies(clean_traversals(messages_df), norms_df).filter(
        "is_anomaly_slow = 1"
    )
    metric_exprs = (TRAVEL_TIME, "segment_hour_mean", "z_score_segment_hour AS z_score")
    # Deduplicate after filtering so that the state store only has to track the few alerts.
    return append_stream(
        _deduplicate_messages(slow_df.selectExpr(*_MESSAGE_COLUMNS, *metric_exprs)),
        folder,
        "alerts",
        pace,
    )


def track_hourly_congestion(
    messages_df: DataFrame, freeflow_df: DataFrame, folder: str, pace: Pace
) -> DataFrame:
    """Maintain the row count, mean travel time and congestion index per segment and clock hour.

    A correction can move a record to another hour, and streaming aggregations cannot retract rows.
    A ledger converts each micro-batch into signed deltas, and only the affected hours are upserted.
    """
    spark = messages_df.sparkSession
    ledger = Ledger(spark, f"{folder}/ledger", _HOURLY_KEY_COLUMNS)
    hour_start_minute = epoch_minutes(col("hour_start"))
    hourly_table = KeyedTable(
        spark,
        f"{folder}/hours",
        _HOURLY_KEY_COLUMNS,
        to_ddl(_HOURLY_COLUMNS),
        hour_start_minute,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        ledger.post(batch_df, label)
        changes_df = ledger.changes(label)
        existing_df = hourly_table.lookup(changes_df).select(*changes_df.columns)
        totals_df = merge_totals(
            existing_df.unionByName(changes_df), _HOURLY_KEY_COLUMNS
        )
        mean_sec = try_divide("total_sec", "n_rows")
        congestion_df = join_lookup(
            totals_df, freeflow_df, ["segment_id"], spread_by="hour_start"
        ).withColumns(
            {"mean_sec": mean_sec, "congestion_index": congestion_index(mean_sec)}
        )
        hourly_table.upsert(congestion_df.select(*_HOURLY_COLUMNS), label)

    with_hour_df = messages_df.withColumn(
        "hour_start", start_of_hour(col("departure_time"))
    )
    run_stream(with_hour_df, write_batch, folder, pace)
    return hourly_table.read().filter("n_rows > 0").drop("total_sec")


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.dropDuplicates(["message_id"])

"""Schemas of the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Fields reported by the tracking system for one bus traversing one segment.
TRACKING_COLUMNS = {
    "bus_body_no": "string",
    "segment_id": "string",
    "route_code": "string",
    "trip_id": "string",
    "stop_sequence": "int",
    "traveling_time_sec": "double",
    "from_arrival_time_str": "string",
    "arrival_time": "timestamp_ntz",
    "average_time_sec": "double",
    "no_do": "string",
}
TRAVERSAL_COLUMNS = {"row_id": "bigint", **TRACKING_COLUMNS}
FEED_COLUMNS = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    **TRAVERSAL_COLUMNS,
    "arrival_time": "string",
}
FORECAST_COLUMNS = {"row_id": "bigint", "model_name": "string", "pred_log": "double"}
PLANNED_LEG_COLUMNS = {
    "leg_id": "bigint",
    "no_do": "string",
    "stop_sequence": "int",
    "segment_id": "string",
    "planned_departure": "timestamp_ntz",
    "bus_body_no": "string",
    "trip_id": "string",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or fail fast if any required column is missing."""
    missing = sorted(set(required_columns).difference(df.columns))
    if missing:
        raise MissingColumnsError(f"Required columns are missing: {', '.join(missing)}")
    return df

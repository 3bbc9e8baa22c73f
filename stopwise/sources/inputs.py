"""Readers for the input tables. Each table is a Parquet file or folder `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id

from stopwise.functions.numeric import nan_to_null
from stopwise.functions.times import parse_time
from stopwise.sources import schemas
from stopwise.sources.scratch import materialize


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str], time_format: str | None = None
) -> DataFrame:
    """Validate and cast the required columns, parsing timestamps and converting NaN to null.

    Other columns pass through unchanged.
    """
    actual_types = dict(schemas.require_columns(df, column_types).dtypes)
    conversions = {}
    for name, dtype in column_types.items():
        if dtype == "double":
            conversions[name] = nan_to_null(col(name).cast(dtype))
        elif dtype == "timestamp_ntz" and actual_types[name] == "string":
            conversions[name] = parse_time(col(name), time_format)
        elif actual_types[name] != dtype:
            conversions[name] = col(name).cast(dtype)
    return df.withColumns(conversions)


def parse_records(records_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Conform dump or feed records to the tracking schema and add `departure_time`."""
    departure_time = parse_time(col("from_arrival_time_str"), time_format)
    # Catalyst would inline a plain expression into each filter on the column and reparse every
    # string. A single-element explode is evaluated once and still lets other filters push down.
    return conform_to_schema(
        records_df, schemas.TRACKING_COLUMNS, time_format
    ).withColumn("departure_time", explode(array(departure_time)))


def read_dump(
    spark: SparkSession, path: str, time_format: str | None = None
) -> DataFrame:
    """Read and parse a tracking dump.

    If `row_id` is missing, IDs are assigned in read order and the result is materialized so that
    they stay stable across task retries.
    """
    dump_df = schemas.require_columns(
        spark.read.parquet(path), schemas.TRACKING_COLUMNS
    )
    if "row_id" not in dump_df.columns:
        with_ids_df = dump_df.select(monotonically_increasing_id().alias("row_id"), "*")
        dump_df = materialize(with_ids_df, "numbered-dump")
    return parse_records(dump_df, time_format)


def read_traversals(
    spark: SparkSession, data_dir: str, time_format: str | None = None
) -> DataFrame:
    """Read and parse the uncleaned dump, with one row per recorded segment traversal."""
    return read_dump(spark, table_path(data_dir, "traversals"), time_format)


def read_raw_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned dump without `departure_time`, avoiding the cost of parsing it."""
    return conform_to_schema(
        read_table(spark, data_dir, "traversals"), schemas.TRACKING_COLUMNS
    )


def read_feed(
    spark: SparkSession, data_dir: str, time_format: str | None = None
) -> DataFrame:
    """Read and parse the feed of new, late and corrected records, including redeliveries."""
    feed_df = read_table(spark, data_dir, "traversal_feed")
    return parse_records(
        schemas.require_columns(feed_df, schemas.FEED_COLUMNS), time_format
    )


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external models' predictions, stored as ln(1 + seconds), including duplicates."""
    return conform_to_schema(
        read_table(spark, data_dir, "forecast_log"), schemas.FORECAST_COLUMNS
    )


def read_planned_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the timetable's planned legs."""
    legs_df = conform_to_schema(
        read_table(spark, data_dir, "planned_legs"), schemas.PLANNED_LEG_COLUMNS
    )
    return legs_df.select(*schemas.PLANNED_LEG_COLUMNS).distinct()

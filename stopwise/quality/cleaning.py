"""Cleaning rules for tracking records and a report of how many rows they drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, expr, hour, lit

from stopwise.functions.numeric import percent
from stopwise.operators.summaries import combine_summaries
from stopwise.settings import MAX_TRAVEL_SEC, TRAVEL_TIME


def is_clean(max_sec: int = MAX_TRAVEL_SEC) -> Column:
    """Check for a non-null loop, segment, stop and departure, and a travel time <= `max_sec`."""
    return expr(
        "no_do IS NOT NULL AND segment_id IS NOT NULL AND stop_sequence IS NOT NULL"
        f" AND departure_time IS NOT NULL AND {TRAVEL_TIME} <= {max_sec}"
    )


def clean_traversals(traversals: DataFrame, max_sec: int = MAX_TRAVEL_SEC) -> DataFrame:
    """Filter to clean records and add the departure `hour`."""
    return traversals.filter(is_clean(max_sec)).withColumn(
        "hour", hour("departure_time")
    )


def drop_outliers(records: DataFrame, max_sec: int = MAX_TRAVEL_SEC) -> DataFrame:
    """Keep records with a travel time of at most `max_sec`, without validating other columns."""
    return records.filter(col(TRAVEL_TIME) <= max_sec)


def cleaning_report(
    before_df: DataFrame, after_df: DataFrame, max_sec: int = MAX_TRAVEL_SEC
) -> DataFrame:
    """Return a single-row summary of how many records a cleaning step dropped."""
    counts = combine_summaries(
        before_df.selectExpr("count(*) AS rows_before"),
        after_df.selectExpr("count(*) AS rows_after"),
    )
    n_dropped = expr("rows_before - rows_after")
    return counts.select(
        "*",
        n_dropped.alias("rows_dropped"),
        bround(percent(n_dropped, col("rows_before")), 3).alias("pct_dropped"),
        lit(max_sec).alias("max_sec_threshold"),
    )

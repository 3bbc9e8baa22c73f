"""Row-level features derived only from columns of the same row."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hour, log1p, try_divide, weekday

from stopwise.functions.numeric import clip, indicator
from stopwise.functions.times import is_rush_hour
from stopwise.settings import LOG_TRAVEL_TIME, TRAVEL_TIME

# The five most important tree-model features, keyed by the alias used in interaction column names.
INTERACTION_FEATURES = {
    "rolling": "rolling_mean_segment_5",
    "baseline": "baseline_segment_hour",
    "dwell": "time_since_prev_arrival_sec",
    "bus": "bus_encoded",
    "sine": "hour_sin",
}


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add hour, weekday (Monday is 0), weekend and rush-hour flags, and a cyclical hour encoding.

    All are derived from the departure time, because the arrival is unknown at prediction time.
    """
    return rows.withColumn("hour", hour("departure_time")).withColumns(
        {
            "day_of_week": weekday("departure_time"),
            "is_weekend": expr("int(weekday(departure_time) >= 5)"),
            "is_rush_hour": indicator(is_rush_hour(col("hour"))),
            "hour_sin": expr("sin(2 * pi() * hour / 24)"),
            "hour_cos": expr("cos(2 * pi() * hour / 24)"),
        }
    )


def with_trip_progress(rows: DataFrame) -> DataFrame:
    """Add the relative position in the loop, from 0 to 1. Requires the loop's `last_clean_stop`."""
    progress = try_divide("stop_sequence", "last_clean_stop")
    return rows.withColumn("trip_progress", clip(progress, 0.0, 1.0))


def with_outcomes(rows: DataFrame) -> DataFrame:
    """Add the log-transformed label and both deviation ratios. All three leak the target."""
    return rows.withColumns(
        {
            "deviation_ratio": try_divide(TRAVEL_TIME, "average_time_sec"),
            "deviation_ratio_clean": try_divide(TRAVEL_TIME, "baseline_segment_hour"),
            LOG_TRAVEL_TIME: log1p(TRAVEL_TIME),
        }
    )


def interaction_names(features: Mapping[str, str] = INTERACTION_FEATURES) -> list[str]:
    return [f"{first}_x_{second}" for first, second in combinations(features, 2)]


def with_interactions(
    rows: DataFrame, features: Mapping[str, str] = INTERACTION_FEATURES
) -> DataFrame:
    """Add the pairwise products of the features, named by `interaction_names`."""
    products = (
        expr(" * ".join(factors)) for factors in combinations(features.values(), 2)
    )
    return rows.withColumns(dict(zip(interaction_names(features), products)))

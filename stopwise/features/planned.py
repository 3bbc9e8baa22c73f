"""Model features for timetable legs, which have scheduled times but no observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from stopwise.features.dwell import DWELL_FEATURE
from stopwise.features.encoders import Lookup, count_and_mean, travel_time_totals
from stopwise.features.history import EXPANDING_MEAN, ROLLING_MEAN
from stopwise.features.rowwise import with_calendar, with_trip_progress
from stopwise.features.table import FeatureEncoders
from stopwise.functions.numeric import double
from stopwise.operators.windows import last_n_per_group
from stopwise.quality.loops import loop_shapes, with_loop_columns
from stopwise.settings import TIME_ORDER, TRAVEL_TIME
from stopwise.sources.scratch import materialize

_SEGMENT_HOUR_KEYS = ["segment_id", "hour"]


def build_planned_features(
    legs: DataFrame, mean_lookups: list[Lookup], encoders: FeatureEncoders
) -> DataFrame:
    """Build features for deduplicated legs, as of the end of the history in `mean_lookups`.

    Legs without a planned departure get null calendar features. Segments or hours without history
    fall back to the global mean. Dwell time is not in the timetable, so it is imputed with the
    typical value.
    """
    last_stops = legs.groupBy("no_do").agg(
        F.max("stop_sequence").alias("last_clean_stop")
    )
    df = legs.selectExpr("*", "leg_id AS row_id", "planned_departure AS departure_time")
    df = with_calendar(
        with_loop_columns(df, loop_shapes(legs).join(last_stops, "no_do"))
    )
    for lookup in mean_lookups:
        df = lookup.apply(df)
    overrides = {
        "is_rush_hour": when(isnotnull("hour"), col("is_rush_hour")),
        DWELL_FEATURE: double(encoders.dwell_sec),
    }
    return (
        with_trip_progress(encoders.apply(df))
        .withColumns(overrides)
        .drop("last_clean_stop")
    )


def build_latest_mean_lookups(history: DataFrame, recent_rows: int) -> list[Lookup]:
    """Build lookups for both history features as of the end of the cleaned `history`."""
    latest_by_segment = last_n_per_group(
        history, ["segment_id"], TIME_ORDER, recent_rows
    ).groupBy("segment_id")
    rolling_means = latest_by_segment.agg(avg(TRAVEL_TIME).alias(ROLLING_MEAN))
    return build_mean_lookups(
        travel_time_totals(history, _SEGMENT_HOUR_KEYS), rolling_means
    )


def build_mean_lookups(totals: DataFrame, rolling_means: DataFrame) -> list[Lookup]:
    """Build history feature lookups from segment-hour totals and per-segment rolling means."""
    totals = materialize(totals, "history-totals")
    rolling_means = materialize(rolling_means, "recent-means")
    hourly_means = totals.selectExpr(
        *_SEGMENT_HOUR_KEYS, f"total_sec / n_rows AS {EXPANDING_MEAN}"
    )
    global_mean = double(count_and_mean(totals)[1])
    return [
        Lookup(hourly_means, _SEGMENT_HOUR_KEYS, {EXPANDING_MEAN: global_mean}),
        Lookup(rolling_means, ["segment_id"], {ROLLING_MEAN: global_mean}),
    ]

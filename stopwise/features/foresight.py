"""Point-in-time features, computed as of each loop's start to avoid look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stopwise.features.dwell import DWELL_FEATURE
from stopwise.features.history import HISTORY_FEATURES, EXPANDING_MEAN, ROLLING_MEAN
from stopwise.features.rowwise import with_calendar
from stopwise.features.table import FeatureEncoders
from stopwise.functions.numeric import double, array_mean
from stopwise.operators.lookup import join_lookup
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import (
    OrderedGroups,
    last_n_per_group,
    prefix_sums_at_boundaries,
)
from stopwise.session import size_shuffle_for_sort
from stopwise.settings import TIME_ORDER, TRAVEL_TIME
from stopwise.sources.scratch import materialize

# Query rows sort before traversal events with the same timestamp.
_TIMELINE_ORDER = ("moment", "is_known", "row_id")
_SEGMENT_HOUR_ORDER = ("segment_id", "hour", "row_id")


def as_of_loop_start(
    df: DataFrame, history: DataFrame, encoders: FeatureEncoders
) -> DataFrame:
    """Recompute the features that were not available at `loop_start`. Expects materialized input.

    Calendar features use the loop start. Both historical means cover only traversals that had
    departed and arrived by then, and fall back to the global mean of those traversals. Only the
    first dwell time of a loop is available; later ones are imputed with the typical value.

    Query rows and history are unioned into one sorted timeline per segment to avoid a range join.
    """
    first_dwell = when(expr("departure_time = loop_start"), col(DWELL_FEATURE))
    queries = df.withColumn(
        DWELL_FEATURE, first_dwell.otherwise(double(encoders.dwell_sec))
    )
    queries = with_calendar(queries.withColumn("departure_time", col("loop_start")))
    # Pack the remaining query columns into one struct so they take no space in the history rows.
    passthrough_cols = [
        name
        for name in df.columns
        if name not in (*_SEGMENT_HOUR_ORDER, *HISTORY_FEATURES)
    ]
    payload = struct(*passthrough_cols).alias("own")
    queries = queries.select(
        *_SEGMENT_HOUR_ORDER, col("loop_start").alias("moment"), payload
    )
    events = _build_traversal_events(history, df, encoders.recent_rows)
    timeline = union_by_name([queries, events]).withColumn("is_known", isnull("own"))

    sum_cols = {"past_sec": col("total_sec"), "past_rows": zeroifnull("n_rows")}
    segments = OrderedGroups.of(timeline, ["segment_id"], _TIMELINE_ORDER)
    segments = segments.greatest_before(encoders.recent_rows, col("known"), "latest")
    means = {
        EXPANDING_MEAN: try_divide(*sum_cols),
        ROLLING_MEAN: array_mean(col("latest.seconds")),
    }
    as_of_df = (
        segments.sums_before(sum_cols, within=["hour"]).rows().filter("NOT is_known")
    )
    as_of_df = as_of_df.withColumns(means).select(
        *_SEGMENT_HOUR_ORDER, "moment", "is_known", *means, "own.*"
    )
    with size_shuffle_for_sort(df.sparkSession, timeline.count()):
        as_of_df = materialize(as_of_df, "known")

    cold_start_df = as_of_df.filter(isnull(EXPANDING_MEAN)).select(*_TIMELINE_ORDER)
    fallbacks = prefix_sums_at_boundaries(
        timeline, cold_start_df, _TIMELINE_ORDER, sum_cols
    )
    fallbacks = fallbacks.select("row_id", try_divide(*sum_cols).alias("overall"))
    filled_cols = {name: coalesce(name, "overall") for name in means}
    return (
        join_lookup(as_of_df, fallbacks, ["row_id"])
        .withColumns(filled_cols)
        .select(*df.columns)
    )


def _build_traversal_events(
    history: DataFrame, queries: DataFrame, recent_rows: int
) -> DataFrame:
    """Build an event per traversal with its completion time (`moment`) and contribution to totals.

    Events before the earliest loop start are visible to every query, so they are pre-aggregated
    map-side into totals per segment and hour, plus the latest `recent_rows` events per segment.
    Those retained events do not contribute to the totals again.
    """
    events = history.dropna(subset=["arrival_time"]).select(
        *_SEGMENT_HOUR_ORDER,
        greatest("departure_time", "arrival_time").alias("moment"),
        struct(*TIME_ORDER, col(TRAVEL_TIME).alias("seconds")).alias("known"),
        col(TRAVEL_TIME).alias("total_sec"),
        lit(1).alias("n_rows"),
    )
    min_loop_start = queries.agg(F.min("loop_start").cast("string")).first()[0]
    is_early = col("moment") < lit(min_loop_start).cast(
        queries.schema["loop_start"].dataType
    )
    early_events = events.filter(is_early)
    totals = early_events.groupBy("segment_id", "hour").agg(
        *(F.min(name).alias(name) for name in ("row_id", "moment")),
        *(F.sum(name).alias(name) for name in ("total_sec", "n_rows")),
    )
    order_by = [f"known.{name}" for name in TIME_ORDER]
    latest_df = last_n_per_group(
        early_events.drop("total_sec", "n_rows"), ["segment_id"], order_by, recent_rows
    )
    return union_by_name(
        [
            materialize(union_by_name([totals, latest_df]), "known-early"),
            events.filter(~is_early),
        ]
    )

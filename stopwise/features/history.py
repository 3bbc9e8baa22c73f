"""Historical segment features: expanding and rolling means over earlier traversals only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, struct, try_divide

from stopwise.functions.numeric import double
from stopwise.operators.lookup import with_join_hint
from stopwise.operators.quantiles import exact_quantile
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import (
    OrderedGroups,
    last_n_per_group,
    prefix_sums_at_boundaries,
)
from stopwise.session import run_concurrently
from stopwise.settings import ROLLING_WINDOW_ROWS, TIME_ORDER, TRAVEL_TIME
from stopwise.sources.scratch import materialize

EXPANDING_MEAN = "baseline_segment_hour"
ROLLING_MEAN = "rolling_mean_segment_5"
HISTORY_FEATURES = (EXPANDING_MEAN, ROLLING_MEAN)
# SQL expressions for an unaggregated row's contribution to the running sum and count.
_SINGLE_ROW_TOTALS = (TRAVEL_TIME, "1")


def with_history_features(
    clean_df: DataFrame,
    means: Sequence[str] = HISTORY_FEATURES,
    recent_rows: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Add the means from `compute_historical_means`. The earliest row gets the global median."""
    segments, fallbacks, median = run_concurrently(
        clean_df.sparkSession,
        lambda: OrderedGroups.of(clean_df, ["segment_id"], TIME_ORDER),
        lambda: cold_starts(clean_df),
        lambda: exact_quantile(clean_df, TRAVEL_TIME, 0.5),
    )
    return fill_first_row(
        compute_historical_means(segments, fallbacks, means, recent_rows), median, means
    )


def fill_first_row(
    rows: DataFrame, seconds: float | None, means: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Fill null means with `seconds`. Only the earliest row, which has no history, is affected."""
    return rows.withColumns({name: coalesce(name, double(seconds)) for name in means})


def cold_starts(
    rows: DataFrame, sum_count_exprs: tuple[str, str] = _SINGLE_ROW_TOTALS
) -> DataFrame:
    """Materialize the first row per segment and hour with the global mean of all earlier rows."""
    first_rows = rows.groupBy("segment_id", "hour").agg(
        F.min(struct(*TIME_ORDER)).alias("first")
    )
    first_rows = materialize(
        first_rows.select("segment_id", "first.*").dropna(), "first-rows"
    )
    sum_cols = _sum_and_count_columns(sum_count_exprs)
    prefix_sums = prefix_sums_at_boundaries(
        rows, first_rows.select(*TIME_ORDER), TIME_ORDER, sum_cols
    )
    means = prefix_sums.select(*TIME_ORDER, try_divide(*sum_cols).alias("_fallback"))
    return materialize(
        means.join(with_join_hint(first_rows), list(TIME_ORDER)), "cold-starts"
    )


def compute_historical_means(
    segments: OrderedGroups,
    fallbacks: DataFrame,
    means: Sequence[str] = HISTORY_FEATURES,
    recent_rows: int = ROLLING_WINDOW_ROWS,
    sum_count_exprs: tuple[str, str] = _SINGLE_ROW_TOTALS,
) -> DataFrame:
    """Return the rows of all segments with mean travel times over earlier departures.

    `baseline_segment_hour` is the expanding mean per segment and hour of day, and
    `rolling_mean_segment_5` is the mean of the segment's previous `recent_rows` rows. If its window
    is empty, each falls back to the global mean of all earlier rows, from `cold_starts`.
    `sum_count_exprs` defines each row's contribution to the running sum and count.
    """

    def compute_rolling_mean(window: WindowSpec) -> dict:
        return {
            ROLLING_MEAN: avg(TRAVEL_TIME).over(window.rowsBetween(-recent_rows, -1))
        }

    sum_cols = _sum_and_count_columns(sum_count_exprs)
    if ROLLING_MEAN in means:
        segments = segments.look_back(recent_rows, [TRAVEL_TIME], compute_rolling_mean)
    if EXPANDING_MEAN in means:
        segments = segments.sums_before(sum_cols, within=["hour"])
    segment_means = {
        EXPANDING_MEAN: try_divide(*sum_cols),
        ROLLING_MEAN: col(ROLLING_MEAN),
    }
    filled_cols = {name: coalesce(segment_means[name], "_fallback") for name in means}
    rows = segments.annotated(fallbacks, "row_id", "_fallback").rows()
    return rows.withColumns(filled_cols).drop("_fallback", *sum_cols)


def update_history_state(
    clean_df: DataFrame,
    state: DataFrame | None = None,
    recent_rows: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Merge new rows into the compact state used to compute history features incrementally.

    The state consists of synthetic rows that pass through the same windows as real rows. One row
    per segment and hour holds the totals; its departure is null, so it sorts first. The latest rows
    of each segment keep their travel times but do not contribute to the totals.
    """
    rows = _union_with_state(state, clean_df)
    totals = rows.groupBy("segment_id", "hour").agg(
        F.min("row_id").alias("row_id"),
        F.sum("summed_sec").alias("summed_sec"),
        F.sum("n_summed").alias("n_summed"),
    )
    traversals = rows.select("segment_id", "hour", *TIME_ORDER, TRAVEL_TIME).dropna()
    return union_by_name(
        [totals, last_n_per_group(traversals, ["segment_id"], TIME_ORDER, recent_rows)]
    )


def with_incremental_history(
    clean_df: DataFrame, state: DataFrame, recent_rows: int = ROLLING_WINDOW_ROWS
) -> DataFrame:
    """Add both historical means to new rows, using the state from `update_history_state`.

    The new rows must be later than all rows included in the state.
    """
    rows, sum_count_exprs = _union_with_state(state, clean_df), (
        "summed_sec",
        "n_summed",
    )
    segments, fallbacks = run_concurrently(
        clean_df.sparkSession,
        lambda: OrderedGroups.of(rows, ["segment_id"], TIME_ORDER),
        lambda: cold_starts(rows, sum_count_exprs),
    )
    rows = compute_historical_means(
        segments, fallbacks, HISTORY_FEATURES, recent_rows, sum_count_exprs
    )
    return rows.filter("is_new").select(*clean_df.columns, EXPANDING_MEAN, ROLLING_MEAN)


def _sum_and_count_columns(sum_count_exprs: tuple[str, str]) -> dict[str, Column]:
    return dict(zip(["_past_sec", "_past_rows"], map(expr, sum_count_exprs)))


def _union_with_state(state: DataFrame | None, clean_df: DataFrame) -> DataFrame:
    rows = clean_df.selectExpr(
        "*", f"{TRAVEL_TIME} AS summed_sec", "1L AS n_summed", "true AS is_new"
    )
    return rows if state is None else union_by_name([rows, state])

"""Build the model feature table from a parsed dump."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit

from stopwise.features.dwell import (
    BUS_COLUMN,
    add_dwell,
    median_dwell,
    with_dwell_feature,
)
from stopwise.features.encoders import (
    FittedModel,
    SegmentVolatility,
    TargetEncoding,
    Vocabulary,
)
from stopwise.features.history import (
    cold_starts,
    with_incremental_history,
    fill_first_row,
    update_history_state,
    compute_historical_means,
)
from stopwise.features.rowwise import with_calendar, with_outcomes, with_trip_progress
from stopwise.operators.quantiles import exact_quantile
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import OrderedGroups, last_n_per_group
from stopwise.quality.cleaning import clean_traversals
from stopwise.quality.loops import (
    summarize_loops,
    filter_test,
    filter_train,
    assign_split,
)
from stopwise.session import (
    run_concurrently,
    allow_partial_key_copartitioning,
    size_shuffle_for_sort,
)
from stopwise.settings import (
    FEATURES,
    LEAKING_COLUMNS,
    LOG_TRAVEL_TIME,
    MAX_TRAVEL_SEC,
    ROLLING_WINDOW_ROWS,
    SMOOTHING_ROWS,
    TEST_CUTOFF,
    TIME_ORDER,
    TRAVEL_TIME,
)
from stopwise.sources.literals import create_literal_df
from stopwise.sources.scratch import materialize
from stopwise.sources.tables import publish

# Columns that the training table adds to those of the parsed dump.
DERIVED_COLUMNS = (
    "is_gap_suspected",
    "loop_n_segments",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
    "hour_sin",
    "hour_cos",
    "baseline_segment_hour",
    "rolling_mean_segment_5",
    "trip_progress",
    "deviation_ratio",
    "deviation_ratio_clean",
    LOG_TRAVEL_TIME,
    "time_since_prev_arrival_sec",
    "segment_volatility",
    "segment_id_code",
    "trip_id_code",
    "bus_encoded",
    "split",
)

# Columns required to fit the encoders.
FITTED_COLUMNS = (
    "split",
    "segment_id",
    "trip_id",
    BUS_COLUMN,
    TRAVEL_TIME,
    "dwell_sec",
)

_LOOP_FACTS = ("no_do", "is_gap_suspected", "loop_n_segments", "last_clean_stop")
# Null-safe join key derived from the bus number.
_TIMELINE = "_timeline"


class LeakingFeatureError(ValueError):
    """Raised when a feature list contains a column that leaks the target travel time."""


class FeatureSettings(FittedModel):
    """Single-row table of the median dwell time and the settings used to build the features."""

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table)
        self.values = table.first()

    @classmethod
    def fit(
        cls, train_df: DataFrame, recent_rows: int, smoothing_rows: int, path: str
    ) -> FeatureSettings:
        schema = "dwell_sec double, recent_rows int, smoothing_rows int, features array<string>"
        values = median_dwell(train_df), recent_rows, smoothing_rows, FEATURES
        return cls(
            publish(create_literal_df(train_df.sparkSession, schema, [values]), path)
        )


# Table name to encoder class, in `FeatureEncoders` field order.
_PARTS = {
    "segment_volatility": SegmentVolatility,
    "segment_codes": Vocabulary,
    "trip_codes": Vocabulary,
    "bus_encoding": TargetEncoding,
    "feature_settings": FeatureSettings,
}


class FeatureEncoders(NamedTuple):
    """All encoders and settings of the feature table that are fitted on the training set."""

    volatility: SegmentVolatility
    segments: Vocabulary
    trips: Vocabulary
    buses: TargetEncoding
    settings: FeatureSettings

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoders:
        load_tasks = (
            partial(encoder_cls.load, spark, f"{folder}/{name}")
            for name, encoder_cls in _PARTS.items()
        )
        return cls(*run_concurrently(spark, *load_tasks))

    def save(self, folder: str) -> None:
        save_tasks = (
            partial(encoder.save, f"{folder}/{name}")
            for name, encoder in zip(_PARTS, self)
        )
        run_concurrently(self.settings.table.sparkSession, *save_tasks)

    @property
    def dwell_sec(self) -> float | None:
        return self.settings.values.dwell_sec

    @property
    def recent_rows(self) -> int:
        return self.settings.values.recent_rows

    @property
    def smoothing_rows(self) -> int:
        return self.settings.values.smoothing_rows

    def apply(self, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        segment_lookup = self.volatility.lookup().together_with(self.segments.lookup())
        bus_lookup = self.buses.lookup("bus_encoded", self.smoothing_rows)
        for lookup in (segment_lookup, self.trips.lookup(), bus_lookup):
            df = lookup.apply(df, stored)
        return df.drop("n_train_rows")


@dataclass(frozen=True)
class OrderedFeatures:
    """Clean rows of a parsed dump, materialized with `split` and all order-dependent features.

    Encoders are fitted from column-pruned scans of these rows, and any set of encoders can be
    joined onto them.
    """

    rows: DataFrame
    median_sec: float | None
    recent_rows: int

    @classmethod
    def of(
        cls,
        traversals_df: DataFrame,
        test_cut: date = TEST_CUTOFF,
        recent_rows: int = ROLLING_WINDOW_ROWS,
        max_sec: int = MAX_TRAVEL_SEC,
        test_only: bool = False,
        columns: Sequence[str] = ("*",),
    ) -> OrderedFeatures:
        """Materialize `columns` for all rows or only the test set. History always uses all rows."""
        spark = traversals_df.sparkSession
        clean_df = clean_traversals(traversals_df, max_sec)
        split = assign_split(col("loop_start"), test_cut).alias("split")
        loop_summary_df = summarize_loops(traversals_df, max_sec).select(
            *_LOOP_FACTS, split
        )
        start_date = test_cut if test_only else None
        bus_groups, loops_df, median_sec = run_concurrently(
            spark,
            lambda: _build_timelines_with_means(clean_df, recent_rows, start_date),
            lambda: materialize(loop_summary_df, "loops"),
            lambda: exact_quantile(clean_df, TRAVEL_TIME, 0.5),
        )
        n_rows = loops_df.agg(F.sum("loop_n_segments")).first()[0] or 0
        with size_shuffle_for_sort(spark, n_rows):
            features_df = (
                add_dwell(bus_groups)
                .looked_up(loops_df, ["no_do"])
                .rows()
                .drop(_TIMELINE)
            )
            selected_df = (
                filter_test(features_df) if test_only else features_df
            ).select(*columns)
            with allow_partial_key_copartitioning(spark):
                return cls(
                    materialize(selected_df, "features"), median_sec, recent_rows
                )

    def fit(self, folder: str, smoothing_rows: int = SMOOTHING_ROWS) -> FeatureEncoders:
        """Fit the encoders on the training set and save them to `folder`."""
        train_df = filter_train(self.rows)
        settings = (self.recent_rows, smoothing_rows)
        encoder_args = [(), ("segment_id",), ("trip_id",), ([BUS_COLUMN],), settings]
        fit_tasks = (
            partial(encoder_cls.fit, train_df, *args, f"{folder}/{name}")
            for (name, encoder_cls), args in zip(_PARTS.items(), encoder_args)
        )
        return FeatureEncoders(*run_concurrently(train_df.sparkSession, *fit_tasks))

    def encoded(self, encoders: FeatureEncoders) -> DataFrame:
        """Return the rows with all features and outcomes. The result is cheap to re-read."""
        return (
            encoders.apply(self.rows, stored=self.rows)
            .transform(fill_first_row, self.median_sec)
            .transform(with_dwell_feature, encoders.dwell_sec)
            .transform(with_calendar)
            .transform(with_trip_progress)
            .transform(with_outcomes)
            .drop("dwell_sec", "last_clean_stop")
        )


def _build_timelines_with_means(
    clean_df: DataFrame, recent_rows: int, start_date: date | None
) -> OrderedGroups:
    """Group rows by bus in time order, with the means from `compute_historical_means`.

    If `start_date` is set, keep only rows from that date onward and each bus's last earlier row.
    """
    spark = clean_df.sparkSession
    if start_date is None:
        (segment_groups, bus_groups), fallbacks = run_concurrently(
            spark,
            lambda: OrderedGroups.each(
                _keyed(clean_df), [["segment_id"], [_TIMELINE]], TIME_ORDER
            ),
            lambda: cold_starts(clean_df),
        )
        # Recompute the timeline key to keep it out of the shuffle by segment.
        return bus_groups.onto(
            _keyed(
                compute_historical_means(
                    segment_groups, fallbacks, recent_rows=recent_rows
                )
            )
        )

    # Reduce earlier rows map-side to the small state that later rows depend on.
    is_past = (col("departure_time") < start_date) & isnotnull("row_id")
    past_df = clean_df.filter(is_past)
    later_df = clean_df.filter(~is_past)
    arrivals_df = past_df.select(BUS_COLUMN, "no_do", "arrival_time", *TIME_ORDER)
    state_df, last_arrivals_df = run_concurrently(
        spark,
        lambda: materialize(
            update_history_state(past_df, recent_rows=recent_rows), "history"
        ),
        lambda: materialize(
            last_n_per_group(arrivals_df, [BUS_COLUMN], TIME_ORDER), "last-arrivals"
        ),
    )
    features_df, bus_groups = run_concurrently(
        spark,
        lambda: with_incremental_history(later_df, state_df, recent_rows),
        lambda: OrderedGroups.of(
            _keyed(union_by_name([later_df, last_arrivals_df])), [_TIMELINE], TIME_ORDER
        ),
    )
    return bus_groups.onto(_keyed(union_by_name([features_df, last_arrivals_df])))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn(_TIMELINE, coalesce(concat(BUS_COLUMN, lit("+")), lit("")))


def validate_no_leakage(features: Sequence[str]) -> None:
    """Raise `LeakingFeatureError` if any feature leaks the target travel time."""
    leaking_features = sorted(
        name for name in features if name.lower() in LEAKING_COLUMNS
    )
    if leaking_features:
        raise LeakingFeatureError(
            f"These columns leak the travel time: {', '.join(leaking_features)}"
        )


def cast_to_doubles(features: Sequence[str]) -> list[str]:
    return [f"double({name}) AS {name}" for name in features]


def build_design_matrix(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select the identifiers, `split`, the features as doubles in order, and both labels."""
    validate_no_leakage(features)
    feature_exprs = cast_to_doubles(features)
    return df.selectExpr(
        "row_id", "no_do", "split", *feature_exprs, LOG_TRAVEL_TIME, TRAVEL_TIME
    )

"""Dwell time: the interval between a bus's previous arrival and its next departure."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, isnotnull, lag, when

from stopwise.functions.numeric import clip, double
from stopwise.functions.times import seconds_between
from stopwise.operators.quantiles import exact_quantile
from stopwise.operators.windows import OrderedGroups
from stopwise.settings import MAX_DWELL_SEC, TIME_ORDER

BUS_COLUMN = "bus_body_no"
DWELL_FEATURE = "time_since_prev_arrival_sec"


def build_bus_timelines(clean_df: DataFrame) -> OrderedGroups:
    """Partition rows by bus and order them by departure, across loops and days."""
    return OrderedGroups.of(clean_df, [BUS_COLUMN], TIME_ORDER)


def with_dwell(timelines: OrderedGroups) -> DataFrame:
    """Add `dwell_sec`, null where the bus, its previous row or that row's arrival is missing."""
    return add_dwell(timelines).rows()


def add_dwell(timelines: OrderedGroups) -> OrderedGroups:
    """Like `with_dwell`, but return the timelines so that later steps can reuse their shuffle."""

    def lag_arrival(window: WindowSpec) -> dict:
        return {
            "_arrived": when(isnotnull(BUS_COLUMN), lag("arrival_time").over(window))
        }

    rows = timelines.look_back(1, ["arrival_time"], lag_arrival).target
    rows = rows.withColumn("dwell_sec", dwell_seconds(col("_arrived"))).drop("_arrived")
    return replace(timelines, target=rows)


def dwell_seconds(previous_arrival: Column) -> Column:
    """Return the seconds from the previous arrival to departure, clipped to [0, MAX_DWELL_SEC]."""
    return clip(
        seconds_between(previous_arrival, col("departure_time")), 0.0, MAX_DWELL_SEC
    )


def median_dwell(train_df: DataFrame) -> float | None:
    """Return the median of the non-null dwell times."""
    return exact_quantile(train_df, "dwell_sec", 0.5)


def with_dwell_feature(rows: DataFrame, typical_sec: float | None) -> DataFrame:
    """Add the dwell feature: `dwell_sec`, with nulls imputed as `typical_sec`."""
    return rows.withColumn(DWELL_FEATURE, coalesce("dwell_sec", double(typical_sec)))

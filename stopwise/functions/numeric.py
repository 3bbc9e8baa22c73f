"""Row-level arithmetic that returns null for undefined results instead of an error or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expm1,
    greatest,
    isnan,
    least,
    lit,
    size,
    try_divide,
    when,
)

from stopwise.settings import MAX_LOG_PREDICTION, SMOOTHING_ROWS


def double(value: float | None) -> Column:
    """Create a literal of type double, even if the value is None."""
    return lit(value).cast("double")


def nan_to_null(value: Column) -> Column:
    """Normalize NaN to null, since Spark sorts NaN above every number."""
    return when(~isnan(value), value)


def clip(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clip a value to [low, high], preserving nulls, which `least` and `greatest` would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def round_for_ranking(value: Column) -> Column:
    """Round off floating-point error so that equal sums tie regardless of summation order."""
    return F.round(value, 9)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(part * 100.0, total)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def log_to_seconds(log_seconds: Column, limit: float = MAX_LOG_PREDICTION) -> Column:
    """Convert a prediction of ln(1 + seconds) to seconds, clipping it to [0, limit] first."""
    return expm1(clip(log_seconds, 0.0, limit))


def smoothed_mean(
    total: Column, n_rows: Column, prior: Column, prior_rows: int = SMOOTHING_ROWS
) -> Column:
    """Return the group mean shrunk towards `prior`, weighted as `prior_rows` extra observations."""
    return (total + prior * prior_rows) / (n_rows + prior_rows)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))

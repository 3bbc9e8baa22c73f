"""Error metrics for predictions in seconds: per-row errors and their aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, when

# Below this travel time, percentage errors are too inflated to be meaningful.
MIN_PERCENTAGE_BASE_SEC = 5.0


def absolute_error(actual: Column, predicted: Column) -> Column:
    return F.abs(actual - predicted)


def squared_error(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return error * error


def percentage_error(
    actual: Column, predicted: Column, min_actual: float = MIN_PERCENTAGE_BASE_SEC
) -> Column:
    """Absolute error as a percentage of the actual value; null below `min_actual`."""
    relative_error = try_divide(absolute_error(actual, predicted), actual)
    return when(actual >= min_actual, relative_error * 100)


def symmetric_percentage_error(actual: Column, predicted: Column) -> Column:
    """Absolute error as a percentage of the mean magnitude of both values; 0 if both are zero."""
    denominator = F.abs(actual) + F.abs(predicted)
    relative_error = try_divide(absolute_error(actual, predicted), denominator)
    return when(denominator == 0, 0.0).otherwise(relative_error * 200)


def mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error."""
    return avg(absolute_error(actual, predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error."""
    return sqrt(avg(squared_error(actual, predicted)))


def mape(
    actual: Column, predicted: Column, min_actual: float = MIN_PERCENTAGE_BASE_SEC
) -> Column:
    """Mean absolute percentage error over rows where `actual` is at least `min_actual` seconds."""
    return avg(percentage_error(actual, predicted, min_actual))


def smape(actual: Column, predicted: Column) -> Column:
    """Symmetric mean absolute percentage error, in [0, 200]. No rows are filtered out."""
    return avg(symmetric_percentage_error(actual, predicted))

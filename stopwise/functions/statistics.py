"""Aggregates whose built-in equivalents fail or behave differently on small or constant inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    covar_pop,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def is_non_constant(value: Column) -> Column:
    """Check whether a group has more than one distinct value.

    Variance is unreliable for this, as floating-point error alone can make it nonzero.
    """
    return F.min(value) < F.max(value)


def checksum(*columns: str) -> Column:
    """Compute an order-independent hex checksum of a group's rows for change detection."""
    return F.hex(xxhash64(F.sum(xxhash64(*columns).cast("decimal(38, 0)"))))


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return count_if(x.isNotNull() & y.isNotNull())


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson correlation over non-null pairs; null if either side is constant in them."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), coefficient)


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness; null for fewer than three values, 0 for constant input."""
    n = count(value).cast("double")
    corrected = skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(is_non_constant(value), corrected).otherwise(0.0))

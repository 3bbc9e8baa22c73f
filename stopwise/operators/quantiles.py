"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module uses
two passes instead. The first counts values in narrow log-scale bins ("bands") and finds the bands
that contain the target ranks. The second sorts only the values in those bands.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stopwise.operators.lookup import join_lookup, fits_broadcast
from stopwise.operators.skew import min_slice_rows
from stopwise.operators.windows import OrderedGroups
from stopwise.sources.scratch import materialize

# Bands are 0.4% wide and monotonic in the value. 364,000 of them cover all finite doubles.
_BAND_EXPR = "floor(signum(_value) * log1p(abs(_value)) * 256)"
# Bands up to this multiple of the minimum slice size are sorted in one task, without skew handling.
_SMALL_BAND_SLICES = 32


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one column per named quantile of the non-null values, at rank q * (n - 1).

    Returns one row per group, or a single row if `by` is empty. Groups with a null key or no
    values are omitted.
    """
    values_df = df.selectExpr(*by, f"CAST({value_col} AS DOUBLE) AS _value", "1L AS _n")
    values_df = values_df.dropna().withColumn("_band", expr(_BAND_EXPR))
    rank_exprs = {
        name: f"({float(q)!r}D * (_n_values - 1))" for name, q in quantiles.items()
    }
    bands_df = materialize(
        _find_bands_for_ranks(values_df, by, list(rank_exprs.values())),
        "quantile-bands",
    )
    ranked_df = _rank_within_bands(values_df, bands_df, by)

    def build_interpolation_sql(rank: str) -> str:
        low, high = (
            f"max(IF(_rank <= {round_fn}{rank}, _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * max({rank} - floor{rank})"

    return ranked_df.groupBy(*by).agg(
        *(
            expr(f"{build_interpolation_sql(rank)} AS {name}")
            for name, rank in rank_exprs.items()
        )
    )


def exact_quantile(df: DataFrame, value_col: str, quantile: float) -> float | None:
    """Return a single quantile of a column, or None if it has no non-null values."""
    return exact_quantiles(df, value_col, {"result": quantile}).collect()[0].result


def _find_bands_for_ranks(
    values_df: DataFrame, by: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    """Return each group's bands that contain the floor or ceiling of a target rank."""
    running_window = Window.partitionBy(*by).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_rank = " OR ".join(
        f"(_n_below <= ceil{rank} AND floor{rank} < _n_below + _n_band)"
        for rank in rank_exprs
    )
    band_counts_df = values_df.groupBy(*by, "_band").agg(count("*").alias("_n_band"))
    return band_counts_df.select(
        "*",
        F.sum("_n_band").over(full_window).alias("_n_values"),
        (F.sum("_n_band").over(running_window) - col("_n_band")).alias("_n_below"),
    ).filter(contains_rank)


def _rank_within_bands(
    values_df: DataFrame, bands_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Rank the values in the given bands. A row represents `_n` duplicates, at their lowest rank."""
    keys = [*by, "_band"]
    value_count = F.sum("_n").alias("_n")
    if not fits_broadcast(bands_df):
        values_df = values_df.groupBy(*keys, "_value").agg(value_count)
    matched_df = join_lookup(values_df, bands_df, keys, "inner", spread_by="_value")

    small_band_limit = _SMALL_BAND_SLICES * min_slice_rows(values_df.sparkSession)
    if bands_df.filter(f"_n_band > {small_band_limit}").isEmpty():
        band_window = Window.partitionBy(*keys).orderBy("_value")
        running_window = band_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partitioned_df = (
            matched_df.repartition(*by) if by else matched_df.repartition(1)
        )
        cumulative_df = partitioned_df.withColumn(
            "_n_before", F.sum("_n").over(running_window) - col("_n")
        )
    else:
        distinct_df = matched_df.groupBy(*keys, "_n_values", "_n_below", "_value").agg(
            value_count
        )
        groups = OrderedGroups.of(
            materialize(distinct_df, "quantile-values"), keys, ["_value"]
        )
        cumulative_df = groups.sums_before({"_n_before": col("_n")}).rows()
    return cumulative_df.withColumn("_rank", expr("_n_below + _n_before"))

"""Generic reporting helpers: histograms, correlation tables, rankings and combined summaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, zeroifnull

from stopwise.functions.statistics import correlation
from stopwise.operators.lookup import join_lookup, fits_broadcast
from stopwise.session import parallelism
from stopwise.sources.literals import create_literal_df
from stopwise.sources.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in `tag_col`."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    union_df = union_by_name(summaries)
    return union_df.selectExpr(*(f"max({name}) AS {name}" for name in union_df.columns))


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based rank, `place`, as the second column of a small table (e.g. one row per model)."""
    first_col, *other_cols = df.columns
    rank = row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.select(first_col, rank, *other_cols)


def limit_partitions_to_slots(df: DataFrame) -> DataFrame:
    """Coalesce so that the number of sketches to merge depends on cluster size, not file count."""
    return df.coalesce(parallelism(df.sparkSession))


def histogram(df: DataFrame, by: str, n_bins: Column) -> DataFrame:
    """Count the `value` column in equal-width bins over each group's range, including empty bins.

    `n_bins` may depend on the group. A zero-width range is padded by 0.5 on each side.
    """
    df = df.select(by, "value", lit(1).alias("n")).dropna()
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = df.groupBy(by).agg(
        expr(f"min(value) - {padding} AS low"), expr(f"max(value) + {padding} AS high")
    )
    ranges_df = materialize(ranges_df.withColumn("n_bins", n_bins), "histogram-ranges")
    if not fits_broadcast(ranges_df):
        df = df.groupBy(by, "value").agg(F.sum("n").alias("n"))

    bin_expr = (
        "CAST(least(floor(n_bins * (value - low) / (high - low)), n_bins - 1) AS INT)"
    )
    binned_df = join_lookup(df, ranges_df, [by], "inner", "value").withColumn(
        "bin_no", expr(bin_expr)
    )
    empty_bins_df = ranges_df.selectExpr(
        "*", "0 AS n", "explode(sequence(0, n_bins - 1)) AS bin_no"
    )
    return (
        union_by_name([binned_df, empty_bins_df])
        .groupBy(by, "bin_no", "low", "high", "n_bins")
        .agg(F.sum("n").alias("n_values"))
        .selectExpr(
            by,
            "bin_no",
            "low + (high - low) * bin_no / n_bins AS bin_low",
            "low + (high - low) * (bin_no + 1) / n_bins AS bin_high",
            "n_values",
        )
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    Returns `left`, `right`, `n_pairs` and `correlation`, one row per pair. The columns are
    unpivoted and partially aggregated in the scan stage: one narrow aggregate stays within
    whole-stage codegen, whereas hundreds of aggregate columns would not.
    """
    pair_structs = ", ".join(
        f"struct(double({x}) AS x, double({y}) AS y)" for x, y in pairs
    )
    stats_df = (
        df.selectExpr(f"posexplode(array({pair_structs})) AS (pair_no, pair)")
        .filter("pair.x IS NOT NULL AND pair.y IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            count("*").alias("n_pairs"),
            correlation(col("pair.x"), col("pair.y")).alias("correlation"),
        )
    )
    indexed_pairs = ((i, *pair) for i, pair in enumerate(pairs))
    pairs_df = create_literal_df(
        df.sparkSession, "pair_no int, left string, right string", indexed_pairs
    )
    return pairs_df.join(stats_df, "pair_no", "left").select(
        "left", "right", zeroifnull("n_pairs").alias("n_pairs"), "correlation"
    )

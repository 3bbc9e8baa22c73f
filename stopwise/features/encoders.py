"""Feature encoders that are fitted on training data and can be applied to any DataFrame.

Each encoder stores its fitted state in its own table, because the number of buses, segments and
trips grows with the network. `fit` writes that table to a path, and `load` reads it back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, stddev_samp

from stopwise.functions.numeric import double, smoothed_mean
from stopwise.operators.lookup import join_lookup
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import OrderedGroups
from stopwise.settings import SMOOTHING_ROWS, TRAVEL_TIME
from stopwise.sources.scratch import materialize
from stopwise.sources.tables import Table, publish

UNSEEN_CODE = -1


def travel_time_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `n_rows` and `total_sec` per key. Unlike means, these can be merged later."""
    return df.groupBy(*keys).agg(
        count(TRAVEL_TIME).alias("n_rows"), F.sum(TRAVEL_TIME).alias("total_sec")
    )


def merge_totals(totals: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Merge partial aggregates from `travel_time_totals` by key."""
    return totals.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_sec").alias("total_sec")
    )


def count_and_mean(totals: DataFrame) -> tuple[int, float | None]:
    """Return the overall row count and mean travel time from `totals`, or (0, None) if empty."""
    n_rows, total_sec = merge_totals(totals, []).collect()[0]
    return (n_rows, total_sec / n_rows) if n_rows else (0, None)


class FittedModel:
    """Base class for models whose fitted state is stored as a table."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(Table(spark, path).read())

    def save(self, path: str) -> None:
        publish(self.table, path)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and the fallback values for null or unmatched keys."""

    table: DataFrame
    keys: Sequence[str]
    fallbacks: Mapping[str, Column]

    def together_with(self, other: Lookup) -> Lookup:
        """Merge with another lookup on the same join keys, so that only one join is needed."""
        fallbacks = {**self.fallbacks, **other.fallbacks}
        grouped = union_by_name([self.table, other.table]).groupBy(*self.keys)
        return Lookup(
            grouped.agg(*(F.max(c).alias(c) for c in fallbacks)), self.keys, fallbacks
        )

    def apply(self, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        filled_cols = {
            name: coalesce(name, value) for name, value in self.fallbacks.items()
        }
        return join_lookup(df, self.table, self.keys, stored=stored).withColumns(
            filled_cols
        )


class TargetEncoding(FittedModel):
    """Mean travel time per key, smoothed towards the global mean for keys with few rows."""

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table)
        _, self.overall_mean = count_and_mean(table)

    @classmethod
    def fit(cls, train_df: DataFrame, keys: Sequence[str], path: str) -> TargetEncoding:
        return cls(publish(travel_time_totals(train_df, keys), path))

    def lookup(self, output_col: str, prior_rows: int = SMOOTHING_ROWS) -> Lookup:
        """Build a lookup for `n_train_rows` and the encoding.

        Null and unseen keys fall back to the global mean.
        """
        keys = self.table.drop("n_rows", "total_sec").columns
        prior = double(self.overall_mean)
        encoded = smoothed_mean(col("total_sec"), col("n_rows"), prior, prior_rows)
        lookup_df = self.table.select(
            *keys, col("n_rows").alias("n_train_rows"), encoded.alias(output_col)
        )
        return Lookup(lookup_df, keys, {"n_train_rows": lit(0), output_col: prior})


class SegmentVolatility(FittedModel):
    """Sample standard deviation of travel time per segment, and over all segments."""

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table)
        overall_rows = table.filter("is_overall").collect()
        self.overall_std = overall_rows[0].std_sec if overall_rows else None

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> SegmentVolatility:
        stddev_df = train_df.rollup("segment_id").agg(
            expr("grouping(segment_id) = 1 AS is_overall"),
            stddev_samp(TRAVEL_TIME).alias("std_sec"),
        )
        return cls(publish(stddev_df, path))

    def lookup(self) -> Lookup:
        """Build a lookup for `segment_volatility`.

        Segments with fewer than two training rows fall back to the global standard deviation.
        """
        lookup_df = self.table.selectExpr("segment_id", "std_sec AS segment_volatility")
        return Lookup(
            lookup_df, ["segment_id"], {"segment_volatility": double(self.overall_std)}
        )


class Vocabulary(FittedModel):
    """Ordinal encoder that assigns zero-based codes to the sorted distinct values of a column."""

    @classmethod
    def fit(cls, train_df: DataFrame, column: str, path: str) -> Vocabulary:
        distinct_df = materialize(
            train_df.select(column).dropna().distinct(), "vocabulary"
        )
        indexed_df = (
            OrderedGroups.of(distinct_df, [], [column]).numbered("position").rows()
        )
        return cls(
            publish(
                indexed_df.selectExpr(column, f"int(position) AS {column}_code"), path
            )
        )

    def lookup(self) -> Lookup:
        """Build a lookup for `<column>_code`, which is -1 for null and unseen values."""
        key_col, code_col = self.table.columns
        return Lookup(self.table, [key_col], {code_col: lit(UNSEEN_CODE)})

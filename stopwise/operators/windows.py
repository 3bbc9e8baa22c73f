"""Ordered window operations that stay exact and parallel under heavy key skew.

A standard window sends each group to one task. Here a hot group is range-partitioned into
consecutive slices and the window runs per slice. Each slice receives the small amount of state it
needs from preceding slices: their totals, trailing rows or top values. Without hot groups, the
plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from stopwise.operators.lookup import fits_broadcast, shuffled
from stopwise.operators.skew import MAX_SLICES, HotGroups, find_hot_groups, group_hash
from stopwise.sources.scratch import materialize

SLICE_COLUMN = "_slice"
_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group.

    Calls can be chained, and share one shuffle as long as `look_back` comes first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotGroups
    # Both are sliced. Cross-slice state is computed from `source`; new columns go on `target`.
    source: DataFrame
    target: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Assign rows to slices. `df` is read more than once, so it should be cheap to compute."""
        return cls.each(df, [keys], order_by)[0]

    @classmethod
    def each(
        cls, df: DataFrame, groupings: Sequence[Sequence[str]], order_by: Sequence[str]
    ) -> list[OrderedGroups]:
        """Slice `df` for each of several groupings, sharing a single sampling pass."""
        results = []
        for keys, hot_groups in zip(
            groupings, find_hot_groups(df, groupings, order_by)
        ):
            sliced_df = _with_slice_id(df, keys, order_by, hot_groups.cuts)
            results.append(
                cls(tuple(keys), tuple(order_by), hot_groups, sliced_df, sliced_df)
            )
        return results

    def onto(self, enriched_df: DataFrame) -> OrderedGroups:
        """Set the target to `enriched_df`, the same rows with expensive columns. It is read once."""
        return replace(
            self,
            target=_with_slice_id(enriched_df, self.keys, self.order, self.hot.cuts),
        )

    def rows(self) -> DataFrame:
        """Return the target rows with all columns added so far."""
        return self.target.drop(SLICE_COLUMN)

    def hot_rows(self) -> DataFrame:
        """Return the source rows of hot groups, including their slice IDs."""
        return self.source.filter(group_hash(self.keys).isin(*self.hot.n_slices))

    def look_back(
        self,
        max_lag: int,
        input_cols: Sequence[str],
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> OrderedGroups:
        """Add window columns that read `input_cols` from at most `max_lag` preceding rows."""
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        if not self.hot.n_slices:
            return replace(self, target=self.target.withColumns(build_columns(window)))
        padded_df = self.target.unionByName(
            self._tails(max_lag, input_cols), allowMissingColumns=True
        )
        result_df = (
            padded_df.withColumns(build_columns(window))
            .filter(isnull(_OVERLAP_COLUMN))
            .drop(_OVERLAP_COLUMN)
        )
        return replace(self, target=result_df)

    def sums_before(
        self, measures: Mapping[str, Column], within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add each named measure's sum over the group's preceding rows, defaulting to 0.

        `within` further partitions the groups by low-cardinality columns.
        """
        partition_cols = [*self.keys, *within, SLICE_COLUMN]
        window = _preceding_rows_window(partition_cols, self.order)
        local_sums_df = self.target.withColumns(
            {
                name: zeroifnull(F.sum(measure).over(window))
                for name, measure in measures.items()
            }
        )
        if not self.hot.n_slices:
            return replace(self, target=local_sums_df)
        # Safe to broadcast: one row per slice and `within` value, and the slice count is capped.
        carry_df = broadcast(self._sums_of_earlier_slices(measures, partition_cols))
        joined_df = local_sums_df.join(
            carry_df, struct(*partition_cols) == col("_part"), "left"
        )
        totals = {
            name: col(name) + zeroifnull(col(f"_carry.{name}")) for name in measures
        }
        return replace(
            self, target=joined_df.withColumns(totals).drop("_part", "_carry")
        )

    def greatest_before(self, n: int, value: Column, name: str) -> OrderedGroups:
        """Add the top `n` of the distinct, non-null values in the group's preceding rows."""
        partition_cols = [*self.keys, SLICE_COLUMN]
        local_df = _with_running_top_n(
            self.target,
            _preceding_rows_window(partition_cols, self.order),
            n,
            value,
            name,
        )
        if not self.hot.n_slices:
            return replace(self, target=local_df)
        # Safe to broadcast: at most `n` values per slice, and the slice count is capped.
        top_df = last_n_per_group(
            self.hot_rows().select(*partition_cols, value.alias("_value")),
            partition_cols,
            ["_value"],
            n,
        )
        window = _preceding_rows_window(self.keys, [SLICE_COLUMN, "_value"])
        running_top_df = _with_running_top_n(top_df, window, n, col("_value"), name)
        carry = min_by(name, struct("_value")).alias("_carry")
        carry_df = broadcast(
            running_top_df.groupBy(struct(*partition_cols).alias("_part")).agg(carry)
        )
        joined_df = local_df.join(
            carry_df, struct(*partition_cols) == col("_part"), "left"
        )
        top_n = F.slice(
            sort_array(coalesce(concat(name, "_carry"), name), asc=False), 1, n
        )
        return replace(
            self, target=joined_df.withColumn(name, top_n).drop("_part", "_carry")
        )

    def annotated(
        self, annotations_df: DataFrame, id_col: str, name: str
    ) -> OrderedGroups:
        """Left-join column `name` from materialized annotations that cover a few rows per group.

        Each annotation has its row's non-null keys, order columns and unique `id_col`. Annotations
        too large to broadcast are collected per slice, which avoids reshuffling the target.
        """
        if fits_broadcast(projected_df := annotations_df.select(id_col, name)):
            return replace(
                self, target=self.target.join(broadcast(projected_df), id_col, "left")
            )
        partition_cols = [*self.keys, SLICE_COLUMN]
        by_slice = _with_slice_id(
            annotations_df, self.keys, self.order, self.hot.cuts
        ).groupBy(*partition_cols)
        arrays_df = by_slice.agg(collect_list(struct(id_col, name)).alias("_notes"))
        arrays_df = arrays_df.selectExpr(
            *partition_cols, f"_notes.{id_col} AS _noted", f"_notes.{name} AS _notes"
        )
        join_keys = partition_cols if self.hot.n_slices else list(self.keys)
        arrays_df = materialize(
            arrays_df.select(*join_keys, "_noted", "_notes"), "notes"
        )
        annotation = expr(
            f"get(_notes, int(array_position(_noted, {id_col})) - 1) AS {name}"
        )
        joined_df = self.target.join(shuffled(arrays_df), join_keys, "left")
        other_cols = self.target.drop(id_col).columns
        return replace(self, target=joined_df.select(id_col, *other_cols, annotation))

    def looked_up(self, lookup_df: DataFrame, on: Sequence[str]) -> OrderedGroups:
        """Left-join a materialized lookup table that has one row per value of `on`.

        Group keys must not be null. If the table is too large to broadcast, its rows are routed to
        the slices that reference them. After a window and `allow_partial_key_copartitioning`, the
        target is not reshuffled.
        """
        if fits_broadcast(lookup_df):
            return replace(
                self, target=self.target.join(broadcast(lookup_df), list(on), "left")
            )
        join_keys = (
            [*self.keys, SLICE_COLUMN, *on] if self.hot.n_slices else [*self.keys, *on]
        )
        distinct_keys_df = self.source.select(*join_keys).distinct()
        routed_df = materialize(
            distinct_keys_df.join(shuffled(lookup_df), list(on)), "routed"
        )
        return replace(
            self, target=self.target.join(shuffled(routed_df), join_keys, "left")
        )

    def merged_with(self, values_df: DataFrame, name: str) -> OrderedGroups:
        """Add column `name` from `values_df`, matched on key and order columns; null if unmatched.

        Uses a union instead of a join, so `values_df` shares the window's shuffle at any size.
        """
        projected_df = values_df.select(
            *self.keys, *self.order, name, lit(True).alias(_OVERLAP_COLUMN)
        )
        sliced_df = _with_slice_id(projected_df, self.keys, self.order, self.hot.cuts)
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        value = F.max(name).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        union_df = self.target.unionByName(
            sliced_df, allowMissingColumns=True
        ).withColumn(name, value)
        return replace(
            self, target=union_df.filter(isnull(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN)
        )

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 0-based row number within each group."""
        return self.sums_before({name: lit(1)})

    def _sums_of_earlier_slices(
        self, measures: Mapping[str, Column], partition_cols: list[str]
    ) -> DataFrame:
        totals = [F.sum(measure).alias(name) for name, measure in measures.items()]
        window = _preceding_rows_window(partition_cols[:-1], [SLICE_COLUMN])
        carry = struct(*(F.sum(name).over(window).alias(name) for name in measures))
        slice_totals_df = self.hot_rows().groupBy(*partition_cols).agg(*totals)
        return slice_totals_df.select(
            struct(*partition_cols).alias("_part"), carry.alias("_carry")
        )

    def _tails(self, max_lag: int, input_cols: Sequence[str]) -> DataFrame:
        """Replicate each hot slice's trailing rows to the later slices that may read them."""
        required_cols = dict.fromkeys(
            [*self.keys, *self.order, *input_cols, SLICE_COLUMN]
        )
        desc_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(desc, self.order)
        )
        slice_span = -(-max_lag // self.hot.rows_per_slice)
        return (
            self.hot_rows()
            .select(
                *required_cols, row_number().over(desc_window).alias(_OVERLAP_COLUMN)
            )
            .filter(f"{_OVERLAP_COLUMN} <= {max_lag}")
            .withColumn(
                SLICE_COLUMN,
                expr(
                    f"explode(sequence({SLICE_COLUMN} + 1, {SLICE_COLUMN} + {slice_span}))"
                ),
            )
        )


def last_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last `n` rows of each group.

    Spark also applies the window group limit before the shuffle, so hot groups need no slicing.
    """
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_from_end", row_number().over(desc_window))
    return ranked_df.filter(f"_from_end <= {n}").drop("_from_end")


def prefix_sums_at_boundaries(
    df: DataFrame,
    boundaries_df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum each measure over the rows before each boundary, a distinct position in the global order.

    Up to `MAX_SLICES` boundaries split the rows into slices, which are summed without shuffling
    the rows. With more, only the order and measure columns are sorted together with the boundaries.
    """
    projected_df = df.select(
        *order_by, *(measure.alias(name) for name, measure in measures.items())
    )
    boundaries = (
        boundaries_df.select(group_hash([]), *order_by).limit(MAX_SLICES + 1).toArrow()
    )
    if boundaries.num_rows > MAX_SLICES:
        sum_cols = {f"{name}_before": col(name) for name in measures}
        markers_df = boundaries_df.select(*order_by, lit(False).alias("_is_row"))
        union_df = projected_df.withColumn("_is_row", lit(True)).unionByName(
            markers_df, allowMissingColumns=True
        )
        cumulative_df = (
            OrderedGroups.of(union_df, [], [*order_by, "_is_row"])
            .sums_before(sum_cols)
            .rows()
        )
        return (
            cumulative_df.filter("NOT _is_row")
            .select(*order_by, *sum_cols)
            .toDF(*order_by, *measures)
        )
    boundaries = boundaries.sort_by([(name, "ascending") for name in order_by])
    slices = _with_slice_id(projected_df, [], order_by, boundaries).groupBy(
        SLICE_COLUMN
    )
    slices = slices.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in measures)
    ).toArrow()
    result = boundaries.select(order_by)
    for name in measures:
        slice_sums = np.bincount(
            slices[SLICE_COLUMN].to_numpy(),
            slices[name].to_numpy(),
            boundaries.num_rows + 1,
        )
        result = result.append_column(name, [slice_sums.cumsum(dtype=float)[:-1]])
    schema = boundaries_df.select(
        *order_by, *(lit(0.0).alias(name) for name in measures)
    ).schema
    return df.sparkSession.createDataFrame(result, schema)


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_top_n(
    df: DataFrame, preceding_window: WindowSpec, n: int, value: Column, name: str
) -> DataFrame:
    """Add an array of the top `n` preceding values.

    The second largest is the running max of `least(value, largest)`, and so on for each rank.
    """
    rank_cols = [f"_place_{i}" for i in range(n)]
    candidate = value
    for rank_col in rank_cols:
        df = df.withColumn(rank_col, F.max(candidate).over(preceding_window))
        candidate = when(
            value.isNotNull() & isnotnull(rank_col), least(value, rank_col)
        )
    return df.withColumn(name, array_compact(array(*rank_cols))).drop(*rank_cols)


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    """Add each row's slice ID: the number of boundaries at or before it."""
    sliced_df = df.withColumn(SLICE_COLUMN, lit(0))
    position = col("_position")
    current_id = col(SLICE_COLUMN)
    if not boundaries.num_rows:
        return sliced_df
    sliced_df = sliced_df.withColumn("_position", struct(group_hash(keys), *order_by))
    boundary_list = pa.ListArray.from_arrays(
        [0, boundaries.num_rows], boundaries.to_struct_array().combine_chunks()
    )
    schema = sliced_df.select(array("_position").alias("cuts")).schema
    boundary_array = df.sparkSession.createDataFrame(
        pa.table({"cuts": boundary_list}), schema
    ).scalar()
    # Unroll the binary search into the query plan so that it runs in generated code.
    for bit in reversed(range(boundaries.num_rows.bit_length())):
        candidate_id = expr(f"{SLICE_COLUMN} + {1 << bit}")
        reached_boundary = try_element_at(boundary_array, candidate_id) <= position
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, when(reached_boundary, candidate_id).otherwise(current_id)
        )
    return sliced_df.drop("_position")

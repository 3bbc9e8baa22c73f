"""Loop-level aggregates and a time-based train/test split that keeps each loop in one split.

A loop is one run of one bus: the records that share a `no_do`. Loop statistics are aggregated and
joined back instead of computed with window functions, so map-side aggregation handles skewed keys,
such as an order number reused for a third of all records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, when

from stopwise.operators.lookup import join_lookup
from stopwise.quality.cleaning import clean_traversals, is_clean
from stopwise.settings import MAX_TRAVEL_SEC, TEST_CUTOFF, VALIDATION_CUTOFF
from stopwise.sources.scratch import materialize

# Partial aggregates per loop and block of 64 stop numbers. `stops` is a bitmap of the numbers seen.
_SHAPE_PARTIAL_AGGS = (
    "count(*) AS n_rows",
    "min(stop_sequence) AS first_stop",
    "max(stop_sequence) AS last_stop",
    "bit_or(shiftleft(1L, stop_sequence & 63)) AS stops",
)
_CLEAN_PARTIAL_AGGS = (
    "min(departure_time) FILTER (WHERE _is_clean) AS loop_start",
    "max(stop_sequence) FILTER (WHERE _is_clean) AS last_clean_stop",
)
# A loop has a gap if and only if its distinct stop count is less than the size of its stop range.
_SHAPE_FINAL_AGGS = (
    "sum(n_rows) AS loop_n_segments",
    "coalesce(sum(bit_count(stops)) <= bigint(max(last_stop)) - min(first_stop), false)"
    " AS is_gap_suspected",
)
_CLEAN_FINAL_AGGS = (
    "min(loop_start) AS loop_start",
    "max(last_clean_stop) AS last_clean_stop",
)


class SplitLeakError(ValueError):
    """Raised when a loop has rows in both the train and test splits."""


def _aggregate_by_stop_block(
    records: DataFrame, agg_exprs: tuple[str, ...]
) -> DataFrame:
    blocks = records.filter("no_do IS NOT NULL").withColumn(
        "stop_block", expr("coalesce(shiftright(stop_sequence, 6), 0)")
    )
    return blocks.groupBy("no_do", "stop_block").agg(*map(expr, agg_exprs))


def loop_shapes(records: DataFrame) -> DataFrame:
    """Return each loop's record count and whether its stop sequence has a gap."""
    return (
        _aggregate_by_stop_block(records, _SHAPE_PARTIAL_AGGS)
        .groupBy("no_do")
        .agg(*map(expr, _SHAPE_FINAL_AGGS))
    )


def summarize_loops(traversals: DataFrame, max_sec: int = MAX_TRAVEL_SEC) -> DataFrame:
    """Return each loop's size and gap flag, plus the start time and last stop of its clean rows.

    Size and gap flag use the uncleaned records, so a dropped outlier is not mistaken for a gap.
    """
    flagged_df = traversals.withColumn("_is_clean", is_clean(max_sec))
    partial_aggs = _aggregate_by_stop_block(
        flagged_df, _SHAPE_PARTIAL_AGGS + _CLEAN_PARTIAL_AGGS
    )
    return partial_aggs.groupBy("no_do").agg(
        *map(expr, _SHAPE_FINAL_AGGS + _CLEAN_FINAL_AGGS)
    )


def with_loop_columns(df: DataFrame, loops: DataFrame, how: str = "left") -> DataFrame:
    """Join `loops`, which has one row per loop, to `df` on `no_do`."""
    return join_lookup(df, materialize(loops, "loops"), ["no_do"], how)


def is_complete_loop() -> Column:
    """Check that a loop has multiple records and no gap, as required for sequence modeling."""
    return expr("NOT boolean(is_gap_suspected) AND loop_n_segments > 1")


def assign_split(loop_start: Column, test_cutoff: date = TEST_CUTOFF) -> Column:
    """Return `train` for loops that start before the cutoff, otherwise `test`."""
    return when(loop_start < test_cutoff, "train").otherwise("test")


def assign_fold(
    loop_start: Column,
    validation_cutoff: date = VALIDATION_CUTOFF,
    test_cutoff: date = TEST_CUTOFF,
) -> Column:
    """Return `fit`, `validation` or `test`, holding out the last training days for tuning."""
    train_fold = when(loop_start < validation_cutoff, "fit").otherwise("validation")
    return when(loop_start < test_cutoff, train_fold).otherwise("test")


def with_split(clean_df: DataFrame, test_cutoff: date = TEST_CUTOFF) -> DataFrame:
    """Add a `split` column based on the earliest departure in each row's loop."""
    split = expr("IF(_starts_early, 'train', 'test')")
    return (
        _flag_early_loops(clean_df, test_cutoff)
        .withColumn("split", split)
        .drop("_starts_early")
    )


def with_fold(df: DataFrame, validation_cutoff: date = VALIDATION_CUTOFF) -> DataFrame:
    """Add a `fold` column. Requires an existing `split` column."""
    fold = expr("IF(split = 'test', 'test', IF(_starts_early, 'fit', 'validation'))")
    return (
        _flag_early_loops(df, validation_cutoff)
        .withColumn("fold", fold)
        .drop("_starts_early")
    )


def _flag_early_loops(clean_df: DataFrame, cutoff: date) -> DataFrame:
    """Add `_starts_early`, which is true for rows whose loop starts before the cutoff.

    A row's own departure time gives the same result except in the few loops that span the cutoff.
    Joining only those loops usually avoids shuffling the input rows.
    """
    is_early = col("departure_time") < cutoff
    loop_flags = clean_df.groupBy("no_do").agg(
        (bool_or(is_early) & ~bool_and(is_early)).alias("_crosses_cut")
    )
    flagged_df = with_loop_columns(clean_df, loop_flags.filter("_crosses_cut"))
    return flagged_df.withColumn("_starts_early", is_early | col("_crosses_cut")).drop(
        "_crosses_cut"
    )


def filter_train(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def filter_test(df: DataFrame) -> DataFrame:
    return df.filter("split = 'test'")


def common_test_set(df: DataFrame) -> DataFrame:
    """Return the rows of complete test loops, the evaluation set shared by all models."""
    return filter_test(df).filter(is_complete_loop())


def clean_loop_rows(traversals: DataFrame) -> DataFrame:
    """Return clean rows enriched with their loop's start time, size and gap flag."""
    loop_cols = ("no_do", "loop_start", "loop_n_segments", "is_gap_suspected")
    return with_loop_columns(
        clean_traversals(traversals), summarize_loops(traversals).select(*loop_cols)
    )


def complete_loop_rows(traversals: DataFrame, since: date | None = None) -> DataFrame:
    """Return clean rows, with `loop_start`, of complete loops that start on or after `since`."""
    loops = (
        summarize_loops(traversals)
        .filter(is_complete_loop())
        .select("no_do", "loop_start")
    )
    clean_df = clean_traversals(traversals)
    if since:
        loops = loops.filter(col("loop_start") >= since)
        clean_df = clean_df.filter(col("departure_time") >= since)
    return with_loop_columns(clean_df, loops, "inner")


def find_leaked_loops(df: DataFrame) -> DataFrame:
    """Return the `no_do` of loops that have rows in both splits. A valid split has none."""
    loop_flags = df.groupBy("no_do").agg(
        expr("bool_or(split = 'train') AND bool_or(split = 'test') AS is_shared")
    )
    return loop_flags.filter("is_shared").select("no_do")


def require_disjoint_splits(df: DataFrame) -> None:
    """Raise `SplitLeakError` if any loop appears in both the train and test splits."""
    leaked_loop = find_leaked_loops(df).first()
    if leaked_loop:
        raise SplitLeakError(f"Loop {leaked_loop.no_do} has rows in both splits.")


def audit_split(df: DataFrame) -> DataFrame:
    """Report counts, dates and ratio fill rate per split, from clean rows with loop columns."""
    per_loop = df.groupBy("no_do", "split").agg(
        count("*").alias("n_rows"),
        bool_or(is_complete_loop()).alias("is_complete"),
        F.min("departure_time").alias("first_departure"),
        F.max("departure_time").alias("last_departure"),
        expr("count_if(average_time_sec != 0) AS n_ratios"),
    )
    return (
        per_loop.withColumn("n_splits", expr("count(*) OVER (PARTITION BY no_do)"))
        .groupBy("split")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_loops"),
            expr("count_if(is_complete) AS n_complete_loops"),
            expr("date(min(first_departure)) AS first_date"),
            expr("date(max(last_departure)) AS last_date"),
            expr("100D * sum(n_ratios) / sum(n_rows) AS pct_ratio_filled"),
            expr("count_if(n_splits > 1) AS n_shared_loops"),
        )
    )

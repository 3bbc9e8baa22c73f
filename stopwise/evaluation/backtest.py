"""Backtesting of the baseline model at historical cutoff dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from stopwise.evaluation.scores import evaluate, with_actual
from stopwise.features.encoders import merge_totals, travel_time_totals
from stopwise.models.baseline import CELL_KEYS, SegmentHourBaseline
from stopwise.operators.lookup import join_lookup
from stopwise.operators.summaries import union_by_name
from stopwise.quality.cleaning import clean_traversals
from stopwise.quality.loops import is_complete_loop, summarize_loops
from stopwise.session import run_concurrently
from stopwise.sources.scratch import materialize, new_scratch_path


def backtest_baseline(
    traversals: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """For each cutoff, fit on loops that start earlier and evaluate complete loops in the horizon.

    Rows are pre-aggregated once for all fits, grouped by the first cutoff after their loop's start.
    """
    spark = traversals.sparkSession
    clean_df = clean_traversals(traversals)
    start = col("loop_start")
    loop_summary = summarize_loops(traversals).select(
        "no_do", start, is_complete_loop().alias("is_complete")
    )
    loops = materialize(loop_summary, "loops")
    known_at = coalesce(*(when(start < cutoff, cutoff) for cutoff in sorted(cutoffs)))
    with_cutoff_df = join_lookup(clean_df, loops, ["no_do"]).withColumn(
        "known_at", known_at
    )
    totals = materialize(
        travel_time_totals(with_cutoff_df, [*CELL_KEYS, "known_at"]), "backtest-totals"
    )

    def evaluate_cutoff(cutoff: date) -> DataFrame:
        train_totals = merge_totals(totals.filter(col("known_at") <= cutoff), CELL_KEYS)
        baseline = SegmentHourBaseline.from_totals(
            train_totals, new_scratch_path(spark, "baseline")
        )
        in_horizon = (start >= cutoff) & (start < cutoff + timedelta(days=horizon_days))
        after_cutoff_df = clean_df.filter(col("departure_time") >= cutoff)
        test_df = join_lookup(
            after_cutoff_df,
            loops.filter(in_horizon & col("is_complete")),
            ["no_do"],
            "inner",
        )
        return evaluate(baseline.predict(with_actual(test_df))).select(
            lit(cutoff).alias("cut_date"),
            lit(baseline.n_rows).cast("bigint").alias("n_train_rows"),
            *("n_rows", "mae_s", "rmse_s", "loop_mae_s", "n_loops"),
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(evaluate_cutoff, cutoff) for cutoff in cutoffs)
        )
    )

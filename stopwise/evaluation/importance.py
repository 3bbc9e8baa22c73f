"""Gain-based and permutation feature importance for tree models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    struct,
    xxhash64,
)

from stopwise.evaluation.scores import evaluate_each
from stopwise.models.trees import NO_CHILD, with_tree_seconds
from stopwise.operators.summaries import with_rank
from stopwise.operators.windows import SLICE_COLUMN, OrderedGroups
from stopwise.session import run_concurrently, count_sort_partitions
from stopwise.settings import FEATURES, SEED
from stopwise.sources.literals import create_literal_df

_INTACT = ""


def gain_importance(nodes: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rank features by mean split gain, normalized to sum to 1."""
    splits = (
        nodes.filter(col("left_no") != NO_CHILD)
        .groupBy(col("feature_name").alias("feature"))
        .agg(count("*").alias("n_splits"), avg("gain").alias("mean_gain"))
    )
    feature_names = create_literal_df(
        nodes.sparkSession, "feature string", zip(features)
    )
    gains = feature_names.join(splits, "feature", "left").fillna(0)
    normalized_gain = expr(
        "coalesce(try_divide(mean_gain, sum(mean_gain) OVER ()), 0D)"
    )
    return with_rank(
        gains.withColumn("importance", normalized_gain), desc("importance"), "feature"
    )


def permutation_importance(
    df: DataFrame, nodes: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the tree model's loop MAE before and after permuting each feature across all rows."""
    input_df = df.select("row_id", "no_do", "actual_sec", *FEATURES)
    variants = _shuffle_features_by_loop(input_df, seed).withColumn(
        "feature", explode(lit([_INTACT, *FEATURES]))
    )
    permuted_cols = {
        name: expr(f"IF(feature = '{name}', shuffled.{name}, {name})")
        for name in FEATURES
    }
    scored = with_tree_seconds(
        variants.withColumns(permuted_cols).drop("shuffled"), nodes, "pred_sec"
    )
    variant_names = create_literal_df(
        df.sparkSession, "feature string", zip([_INTACT, *FEATURES])
    )
    scores = evaluate_each(scored, variant_names)
    unpermuted_mae = f"max(IF(feature = '{_INTACT}', loop_mae_s, NULL)) OVER ()"
    return scores.selectExpr(
        "feature",
        f"{unpermuted_mae} AS intact_loop_mae_s",
        "loop_mae_s AS shuffled_loop_mae_s",
        f"loop_mae_s - {unpermuted_mae} AS increase_s",
        "n_loops",
    ).filter(col("feature") != _INTACT)


def _shuffle_features_by_loop(df: DataFrame, seed: int) -> DataFrame:
    """Add permuted features as `shuffled` and repartition by loop, splitting skewed loops.

    The permutation spreads each loop across partitions. Co-locating its rows again allows partial
    aggregation in the task that scores them, so only one sum per loop and variant is shuffled.
    """
    spark = df.sparkSession
    permuted_df, loops, n_rows = run_concurrently(
        spark,
        lambda: with_permuted_columns(df, FEATURES, "shuffled", seed),
        lambda: OrderedGroups.of(df, ["no_do"], ["row_id"]),
        df.count,
    )
    sliced_df = loops.onto(permuted_df).target.drop("row_id")
    return sliced_df.repartition(
        count_sort_partitions(spark, n_rows), "no_do", SLICE_COLUMN
    ).drop(SLICE_COLUMN)


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], name: str, seed: int
) -> DataFrame:
    """Add a struct with the `columns` of another random row, sampled without replacement.

    Rows are ordered by a seeded hash and the values are circularly shifted by one row.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), "row_id"))
    order_by = ["_draw", "row_id"]
    values = struct(*columns)
    last_row_values = (
        hashed_df.orderBy(*map(desc, order_by)).limit(1).select(values).scalar()
    )

    def lag_values(window: WindowSpec) -> dict:
        return {name: lag(values).over(window)}

    shifted_df = (
        OrderedGroups.of(hashed_df, [], order_by)
        .look_back(1, columns, lag_values)
        .rows()
    )
    return shifted_df.withColumn(name, coalesce(name, last_row_values)).drop("_draw")

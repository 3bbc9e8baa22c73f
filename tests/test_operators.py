"""Compare skew-safe operators against plain versions when one hot key holds a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lag,
    lit,
    spark_partition_id,
    zeroifnull,
)

from stopwise.operators import skew
from stopwise.operators.lookup import join_lookup
from stopwise.operators.quantiles import exact_quantile, exact_quantiles
from stopwise.operators.summaries import histogram
from stopwise.operators.windows import (
    OrderedGroups,
    last_n_per_group,
    prefix_sums_at_boundaries,
)
from stopwise.sources.literals import create_literal_df
from stopwise.sources.scratch import estimate_size_bytes, materialize
from tests.compare import assert_same_rows, get_physical_plan

ORDER_COLUMNS = ["time", "row_id"]
N_ROWS = 6000


@pytest.fixture(scope="module", params=["'hot'", "NULL"])
def rows(request, spark):
    """Return skewed data whose hot-key rows share one `time`, so time ranges cannot split them."""
    skewed_df = spark.range(N_ROWS).selectExpr(
        "id AS row_id",
        f"IF(id % 3 = 0, {request.param}, string(id % 200)) AS key",
        "IF(id % 3 = 0, 50, nullif(pmod(hash(id), 100), 0)) AS time",
        "int(id % 4) AS kind",
        "IF(id % 17 = 0, NULL, pmod(hash(id, 1), 1000) / 8) AS amount",
    )
    return materialize(skewed_df, "rows")


@pytest.fixture
def keep_partitions(set_options):
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def max_partition_fraction(df):
    sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


def earlier_columns(window):
    rolling_mean = avg("amount").over(window.rowsBetween(-5, -1))
    return {"previous": lag("amount").over(window), "mean": rolling_mean}


@pytest.mark.parametrize("keys", [["key"], []])
def test_look_back_across_slices_matches_plain_window(rows, as_if_large, keys):
    groups = OrderedGroups.of(rows, keys, ORDER_COLUMNS)
    assert groups.hot.n_slices
    expected_df = rows.withColumns(
        earlier_columns(Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS))
    )
    assert_same_rows(
        groups.look_back(5, ["amount"], earlier_columns).rows(), expected_df
    )


def test_look_back_longer_than_slice_matches_plain_window(rows, as_if_large):
    small_df = rows.where("row_id < 90")
    groups = OrderedGroups.of(small_df, ["key"], ORDER_COLUMNS)
    assert groups.hot.rows_per_slice == 2
    expected_df = small_df.withColumns(
        earlier_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert_same_rows(
        groups.look_back(5, ["amount"], earlier_columns).rows(), expected_df
    )


@pytest.mark.parametrize(
    ("keys", "within"), [(["key"], []), (["key"], ["kind"]), ([], [])]
)
def test_prefix_sums_across_slices_match_plain_window(rows, as_if_large, keys, within):
    window = Window.partitionBy(*keys, *within).orderBy(*ORDER_COLUMNS)
    prefix_sum = zeroifnull(
        F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    summed = OrderedGroups.of(rows, keys, ORDER_COLUMNS).sums_before(
        {"total": col("amount")}, within
    )
    assert_same_rows(summed.rows(), rows.withColumn("total", prefix_sum))


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_window_is_split_across_partitions(
    rows, as_if_large, keep_partitions, keys
):
    assert (
        max_partition_fraction(
            OrderedGroups.of(rows, keys, ORDER_COLUMNS).numbered("no").rows()
        )
        < 0.25
    )


def test_unskewed_groups_use_plain_window(rows):
    plan = get_physical_plan(
        OrderedGroups.of(rows, ["amount"], ORDER_COLUMNS).numbered("no").rows()
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_skew_sample_size_is_bounded_for_large_input(spark, as_if_large):
    large_df = spark.range(20_000_000).selectExpr("id AS row_id")
    (hot_groups,) = skew.find_hot_groups(large_df, [[]], ["row_id"])
    assert 0 < hot_groups.cuts.num_rows * hot_groups.rows_per_slice < 5000


def test_last_n_per_group_applies_limit_before_shuffle(rows):
    latest_df = last_n_per_group(rows, ["key"], ORDER_COLUMNS, 2)
    expected_pdf = rows.toPandas().sort_values(ORDER_COLUMNS, na_position="first")
    expected_pdf = expected_pdf.groupby("key", dropna=False).tail(2)
    assert sorted(latest_df.toPandas().row_id) == sorted(expected_pdf.row_id)
    assert "WindowGroupLimit" in get_physical_plan(latest_df).split("Exchange")[-1]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_spreads_hot_keys_across_partitions(
    rows, as_if_large, keep_partitions, how
):
    lookup_df = rows.where("key IS DISTINCT FROM '7'").groupBy("key").count()
    joined_df = join_lookup(rows, lookup_df, ["key"], how)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_is_broadcast_only_below_threshold(rows, set_options):
    lookup_df = materialize(rows.groupBy("key").count(), "table")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(rows, lookup_df, ["key"])
    )
    set_options({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "BroadcastHashJoin" not in get_physical_plan(
        join_lookup(rows, lookup_df, ["key"])
    )


@pytest.mark.parametrize("n_loops", [100_000, 200_000])
def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, set_options, n_loops
):
    loops_df = spark.range(n_loops).selectExpr(
        "sha1(string(id % 40000)) || id AS key", "0 AS size"
    )
    lookup_df = materialize(loops_df.orderBy("key"), "table")
    set_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(lookup_df) + 1
            )
        }
    )
    records_df = spark.range(1_000_000).selectExpr("id AS row_id", "string(id) AS key")
    plan = get_physical_plan(join_lookup(records_df, lookup_df, ["key"]))
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("keys", [["key"], ["amount"]])
def test_annotations_are_joined_without_reshuffling_rows(rows, as_if_large, keys):
    condition = "row_id % 50 = 0 AND key IS NOT NULL AND amount IS NOT NULL"
    annotations_df = materialize(
        rows.where(condition).selectExpr(*keys, *ORDER_COLUMNS, "-row_id AS note"),
        "notes",
    )
    numbered = OrderedGroups.of(rows, keys, ORDER_COLUMNS).numbered("no")
    annotated_df = numbered.annotated(annotations_df, "row_id", "note").rows()
    expected_df = numbered.rows().withColumn(
        "note", expr(f"IF({condition}, -row_id, NULL)")
    )
    assert_same_rows(annotated_df, expected_df)
    plan_before, plan_after = (
        get_physical_plan(df.select("*")) for df in (numbered.rows(), annotated_df)
    )
    assert plan_after.count(" Exchange hash") == plan_before.count(" Exchange hash") + 1


@pytest.mark.parametrize("large", [False, True])
def test_exact_quantiles_match_numpy(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(5, 3, 2000) - 100,
        "narrow": 100 + rng.random(2000) / 1000,
        "copies": np.repeat([1.0, 7.0, 8.0], [10, 1500, 1]),
        "tiny": np.array([-1e-300, -0.0, 0.0, 1e-300]),
        "pair": np.array([-1e12, 3e12]),
        "single": np.array([4.0]),
    }
    probabilities = {"least": 0, "low": 0.25, "median": 0.5, "tail": 0.999, "most": 1}
    values = [(name, value) for name, group in groups.items() for value in group]
    df = create_literal_df(
        spark, "name string, v double", [*values, ("empty", None), (None, 1.0)]
    )
    actual = {
        name: quantiles
        for name, *quantiles in exact_quantiles(
            df, "v", probabilities, ["name"]
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(group, list(probabilities.values())), 1e-12
        )


def test_quantile_of_empty_input_is_none(spark):
    assert exact_quantile(create_literal_df(spark, "v double"), "v", 0.5) is None


def test_histogram_widens_range_for_constant_values(spark):
    df = create_literal_df(
        spark, "name string, value double", [("a", 3.0), ("a", 3.0), ("b", None)]
    )
    bins = sorted(map(tuple, histogram(df, "name", lit(2)).collect()))
    assert bins == [("a", 0, 2.5, 3.0, 0), ("a", 1, 3.0, 3.5, 2)]


@pytest.mark.parametrize("most_marks", [2, 100])
def test_prefix_sums_at_boundaries_above_and_below_slice_limit(
    spark, monkeypatch, most_marks
):
    monkeypatch.setattr("stopwise.operators.windows.MAX_SLICES", most_marks)
    boundaries_df = spark.range(100).where("id IN (0, 1, 10, 99)")
    sums_df = prefix_sums_at_boundaries(
        spark.range(100), boundaries_df, ["id"], {"sum": col("id")}
    )
    assert dict(sums_df.collect()) == {0: 0, 1: 0, 10: 45, 99: 4851}

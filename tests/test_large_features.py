"""Tests that feature steps minimize shuffles and sorts without changing their results."""

import pytest
from pyspark.sql.functions import lit

from stopwise.features import foresight, table
from stopwise.features.encoders import Lookup
from stopwise.sources.scratch import materialize
from tests.compare import get_physical_plan


@pytest.fixture
def stored(monkeypatch):
    """Capture the columns and physical plan of each materialized DataFrame, keyed by purpose."""
    captured = {}

    def materialize_spy(df, purpose):
        captured[purpose] = df.columns, get_physical_plan(df)
        return materialize(df, purpose)

    monkeypatch.setattr(table, "materialize", materialize_spy)
    return captured


@pytest.mark.parametrize("n_rows, is_broadcast", [(50_000, True), (2_000, False)])
def test_encoder_just_over_threshold_is_broadcast_only_for_much_larger_input(
    spark, set_options, n_rows, is_broadcast
):
    df = materialize(
        spark.range(n_rows).selectExpr("id AS row_id", "id % 1100 AS key"), "rows"
    )
    codes_df = materialize(
        spark.range(1000).selectExpr("id AS key", "xxhash64(id) AS code"), "codes"
    )
    set_options({"spark.sql.autoBroadcastJoinThreshold": "7000"})
    lookup = Lookup(codes_df, ["key"], {"code": lit(1)})
    assert "Exchange hash" in get_physical_plan(lookup.apply(df))
    encoded_df = lookup.apply(df, df)
    assert ("Exchange hash" not in get_physical_plan(encoded_df)) == is_broadcast
    assert (
        encoded_df.filter("code = IF(key < 1000, xxhash64(key), 1)").count() == n_rows
    )


def test_history_before_first_loop_is_aggregated_before_sorting(spark):
    time_expr = "TIMESTAMP_NTZ '2026-02-02 08:00:00' + make_dt_interval(0, 0, 0, id) AS departure_time"
    history_df = spark.range(1000).selectExpr(
        "id AS row_id", "'S' AS segment_id", "8 AS hour", time_expr
    )
    history_df = history_df.selectExpr(
        "*", "departure_time AS arrival_time", "2D AS traveling_time_sec"
    )
    loop_starts_df = history_df.filter("row_id IN (990, 995)").selectExpr(
        "departure_time AS loop_start"
    )
    events_df = foresight._build_traversal_events(history_df, loop_starts_df, 3)
    assert events_df.count() == 1 + 3 + 10
    assert tuple(events_df.selectExpr("sum(n_rows)", "sum(total_sec)").first()) == (
        1000,
        2000,
    )
    assert sorted(
        row[0] for row in events_df.select("known.row_id").dropna().collect()
    ) == list(range(987, 1000))

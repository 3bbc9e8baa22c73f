"""Tests for forecasting from partial data: at the start of a loop, on a new route, or live."""

import random
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from stopwise.incremental import latest
from stopwise.incremental.latest import LatestRecords
from stopwise.incremental.ledger import Ledger
from stopwise.operators.windows import OrderedGroups
from stopwise.sources.literals import create_literal_df

START_TIME = datetime(2026, 2, 2, 8)


def test_greatest_before_carries_values_across_hot_key_slices(spark, as_if_large):
    values = [
        value if value % 3 else None
        for value in random.Random(1).sample(range(999), 200)
    ]
    rows = [
        (i, "hot" if i % 10 else f"cold {i % 30}", value)
        for i, value in enumerate(values)
    ]
    df = create_literal_df(spark, "row_id long, key string, value int", rows)
    groups = OrderedGroups.of(df, ["key"], ["row_id"])
    assert groups.hot.n_slices
    for row in groups.greatest_before(4, col("value"), "greatest").rows().collect():
        preceding = [
            value for _, key, value in rows[: row.row_id] if key == row.key and value
        ]
        assert row.greatest == sorted(preceding, reverse=True)[:4]


def test_latest_records_refill_only_when_spare_rows_are_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(latest, "SPARE_ROWS", 1)
    columns = {"departure_time": "int", "row_id": "bigint", "segment_id": "string"}
    ledger = Ledger(spark, f"{tmp_path}/ledger", columns)
    refills = []
    monkeypatch.setattr(
        ledger, "counted", lambda: refills.append(1) or Ledger.counted(ledger)
    )
    records = LatestRecords(spark, f"{tmp_path}/latest", ledger, "segment_id", 2)

    def apply_batch(batch_id, *versions):
        df = create_literal_df(
            spark, "row_id long, departure_time int, segment_id string", versions
        )
        constants = "'L' AS no_do", "1 AS stop_sequence", "9D AS traveling_time_sec"
        ledger.post(
            df.selectExpr("*", f"{batch_id}L AS message_id", *constants), str(batch_id)
        )
        records.follow(str(batch_id))
        return dict(
            records.read().select("segment_id", "latest.row_id").collect()
        ), len(refills)

    assert apply_batch(1, *((i, 10 * i, "A") for i in range(1, 7))) == (
        {"A": [6, 5]},
        0,
    )
    assert apply_batch(2, (6, 60, "B"), (7, 15, "A")) == ({"A": [5, 4], "B": [6]}, 0)
    assert apply_batch(3, (5, 5, "A"), (6, None, "B")) == ({"A": [4, 3]}, 1)

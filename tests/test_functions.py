"""Tests for column expressions, focusing on boundary values and edge cases."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from stopwise.functions import metrics, numeric, statistics, times
from stopwise.sources.literals import create_literal_df


def each(spark, data_type, values, expression):
    df = create_literal_df(spark, f"v {data_type}", zip(values)).select(
        expression(col("v"))
    )
    return [row[0] for row in df.collect()]


def aggregate_pairs(spark, pairs, agg_func):
    df = create_literal_df(spark, "a double, b double", pairs)
    return df.agg(agg_func(col("a"), col("b"))).first()[0]


def test_parse_time_parses_valid_timestamps(spark):
    expected = {
        "2026-02-01 08:05:09": datetime(2026, 2, 1, 8, 5, 9),
        "  2026-02-01T08:05:09.25 ": datetime(2026, 2, 1, 8, 5, 9, 250000),
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert each(spark, "string", expected, times.parse_time) == list(expected.values())


def test_parse_time_returns_null_for_malformed_timestamps(spark):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        *(None, "", "now", "2026-02-01", "2026-02-01 08:05", "2026-2-1 8:5:9"),
        *("2026-02-29 08:00:00", "2026-02-01 24:00:00", "2026-02-01 08:00:60"),
        *("2026-02-01 08:00:00Z", "2026-02-01 08:00:00+07:00", "2026-02-01 08:00:00."),
        *(
            "2026-02-01 08:00:00.1234567",
            "2026-02-01 08:00:00\n",
            "\t2026-02-01 08:00:00",
        ),
        *("2026-02-01  08:00:00", "0000-01-01 00:00:00", "x" * 4000),
    ]
    assert set(each(spark, "string", malformed, times.parse_time)) == {None}


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_times = [datetime(2026, 3, 8, 2, 30, 0, 500000), datetime(2026, 3, 8, 3, 10)]
    start = expr("TIMESTAMP_NTZ '2026-03-08 01:00:00'")
    elapsed = each(
        spark, "timestamp_ntz", dst_times, lambda t: times.seconds_between(start, t)
    )
    assert elapsed == [5400.5, 7800]
    hours = each(spark, "timestamp_ntz", dst_times, times.start_of_hour)
    assert hours == [datetime(2026, 3, 8, 2), datetime(2026, 3, 8, 3)]


def test_is_rush_hour(spark):
    flags = each(spark, "int", range(24), times.is_rush_hour)
    assert [hour for hour, is_rush in enumerate(flags) if is_rush] == [
        6,
        7,
        8,
        9,
        16,
        17,
        18,
        19,
    ]


def test_clip_preserves_nulls(spark):
    clipped = each(
        spark, "double", [-1.0, 0.5, 2.0, None], lambda v: numeric.clip(v, 0.0, 1.0)
    )
    assert clipped == [0, 0.5, 1, None]


def test_log_to_seconds_clips_before_converting(spark):
    seconds = each(spark, "double", [-1.0, math.log(61), 20.0], numeric.log_to_seconds)
    assert seconds == pytest.approx([0, 60, math.exp(11) - 1])


@pytest.mark.parametrize(
    ("metric", "pairs", "expected"),
    [
        (metrics.mae, [(100, 110), (100, 70)], 20),
        (metrics.rmse, [(100, 110), (100, 70)], math.sqrt(500)),
        (metrics.mape, [(5, 6), (4.9, 100)], 20),
        (metrics.mape, [(4.9, 100)], None),
        (metrics.smape, [(0, 0), (0, 10)], 100),
        (statistics.correlation, [(1, 6), (2, 4), (3, 2), (9, None), (None, 9)], -1),
        (statistics.correlation, [(0.1, 1), (0.1, 2), (0.1, 3), (5, None)], None),
        (statistics.correlation, [(1, 2)], None),
    ],
)
def test_two_column_aggregates(spark, metric, pairs, expected):
    assert aggregate_pairs(spark, pairs, metric) == pytest.approx(expected)


@pytest.mark.parametrize("values", [[1, 2, 3, 50], [0.1] * 5, [1, 2]])
def test_sample_skewness_matches_pandas(spark, values):
    actual = aggregate_pairs(
        spark, zip(values, values), lambda a, _: statistics.sample_skewness(a)
    )
    expected = pd.Series(values).skew()
    assert actual == (None if math.isnan(expected) else pytest.approx(expected))

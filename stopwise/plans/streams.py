"""Streaming jobs. Each reads a file stream and incrementally updates a result table.

By default a job processes all available files and returns the table. Rerunning it with the same
`output_dir` resumes from the unprocessed files. Given a `Pace` with an interval, it runs
continuously. Results are independent of micro-batch boundaries, arrival order and restarts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, struct

from stopwise.models.baseline import SegmentHourBaseline
from stopwise.models.trees import TreeEnsemble
from stopwise.plans.common import (
    publish_trees,
    read_clean,
    read_modelled,
    read_saved_trees,
    read_split,
)
from stopwise.quality.loops import filter_train
from stopwise.quality.stops import most_frequent_segments
from stopwise.settings import FEED_START, TEST_CUTOFF
from stopwise.sources import schemas
from stopwise.sources.inputs import conform_to_schema, parse_records
from stopwise.sources.releases import ReleaseStore
from stopwise.sources.scratch import resolve_output_folder
from stopwise.sources.tables import Table, get_or_create_table
from stopwise.streaming import feed, tracking
from stopwise.streaming.board import Forecaster, track_arrivals
from stopwise.streaming.dwell import track_dwell
from stopwise.streaming.monitor import track_forecast_errors
from stopwise.streaming.runner import Pace, read_stream
from stopwise.traffic.congestion import freeflow_medians, segment_hour_norms


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse and validate the feed, deduplicating redeliveries and quarantining invalid messages."""
    folder = _folder(spark, output_dir, "feed")
    return feed.validate_messages(
        _read_message_stream(spark, data_dir, pace), folder, pace
    )


def stream_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    test_cut: date = TEST_CUTOFF,
) -> DataFrame:
    """Predict each message's travel time with the baseline model fitted on historical data."""
    folder = _folder(spark, output_dir, "baseline_scoring")
    path = f"{folder}/baseline"
    if Table(spark, path).exists():
        baseline = SegmentHourBaseline.load(spark, path)
    else:
        baseline = SegmentHourBaseline.fit(
            filter_train(read_split(spark, data_dir, test_cut)), path
        )
    return feed.score_messages(
        _read_message_stream(spark, data_dir, pace), baseline, folder, pace
    )


def stream_slow_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit one alert per message with a travel time far above its historical segment-hour mean."""
    folder = _folder(spark, output_dir, "slow_alerts")
    norms = get_or_create_table(
        spark,
        f"{folder}/norms",
        lambda: segment_hour_norms(read_clean(spark, data_dir)),
    )
    return feed.alert_on_slow_messages(
        _read_message_stream(spark, data_dir, pace), norms, folder, pace
    )


def stream_hourly_congestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain hourly mean travel time and congestion index per segment, applying corrections."""
    folder = _folder(spark, output_dir, "hourly_congestion")
    freeflow = get_or_create_table(
        spark,
        f"{folder}/freeflow",
        lambda: freeflow_medians(read_clean(spark, data_dir)),
    )
    return feed.track_hourly_congestion(
        _read_message_stream(spark, data_dir, pace), freeflow, folder, pace
    )


def stream_segment_recent_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the rolling mean of each segment's last five travel times for the next forecast."""
    folder = _folder(spark, output_dir, "recent_means")
    return tracking.track_recent_means(
        _read_traversal_stream(spark, data_dir, pace), folder, pace
    )


def stream_bus_dwell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each bus's dwell times, recomputing them when a record arrives out of order."""
    folder = _folder(spark, output_dir, "bus_dwell")
    return track_dwell(_read_traversal_stream(spark, data_dir, pace), folder, pace)


def stream_loop_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each loop's size, gap flag and total travel time. A late record can close a gap."""
    folder = _folder(spark, output_dir, "loop_totals")
    return tracking.track_loop_totals(
        _read_traversal_stream(spark, data_dir, pace), folder, pace
    )


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily error metrics per model, joining forecasts to actuals as either arrives."""
    columns = schemas.FORECAST_COLUMNS
    folder = _folder(spark, output_dir, "forecast_monitor")
    forecast_log = conform_to_schema(
        read_stream(spark, data_dir, "forecast_log", columns, pace), columns
    )
    return track_forecast_errors(
        _read_traversal_stream(spark, data_dir, pace), forecast_log, folder, pace
    )


def stream_arrival_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    first_day: date = FEED_START,
    test_cut: date = TEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Maintain forecasts for each bus's remaining stops from the saved tree ensemble and the feed.

    On the first run, each trip's stops are derived from historical data. So are the encoders,
    unless `model_path` points to a released model.
    """
    folder = _folder(spark, output_dir, "arrival_board")
    history = read_modelled(spark, data_dir)
    model_store = ReleaseStore(spark, f"{folder}/model")
    if not model_path and not model_store.exists():
        nodes, encoders = read_saved_trees(spark, data_dir, test_cut, None)
        publish_trees(model_store, TreeEnsemble.from_table(nodes), encoders)
    model = read_saved_trees(spark, data_dir, test_cut, model_path or model_store.path)
    stops = collect_list(struct("stop_sequence", "segment_id")).alias("stops")
    by_trip = most_frequent_segments(history).groupBy("trip_id")
    trips = get_or_create_table(spark, f"{folder}/trips", lambda: by_trip.agg(stops))
    forecaster = Forecaster(*model, trips, first_day)
    return track_arrivals(
        history, _read_message_stream(spark, data_dir, pace), forecaster, folder, pace
    )


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/streams/{name}"


def _read_message_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return parse_records(
        read_stream(spark, data_dir, "traversal_feed", schemas.FEED_COLUMNS, pace)
    )


def _read_traversal_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    columns = schemas.TRAVERSAL_COLUMNS
    return parse_records(read_stream(spark, data_dir, "traversals", columns, pace))

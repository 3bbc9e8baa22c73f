"""Jobs that incrementally update stored tables from the feed of new, late and corrected records.

When rerun with the same `output_dir`, each job resumes from its saved state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopwise.incremental.baseline import IncrementalBaseline
from stopwise.incremental.history import DailyHistory
from stopwise.incremental.records import TrackingStore, merged_records
from stopwise.quality.cleaning import clean_traversals
from stopwise.settings import FEED_START
from stopwise.sources.inputs import read_feed, read_raw_traversals, read_traversals
from stopwise.sources.scratch import resolve_output_folder


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored dump, keeping the latest version of each record."""
    feed = read_feed(spark, data_dir)
    store = TrackingStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/tracking_records"
    )
    store.start_from(read_raw_traversals(spark, data_dir))
    store.merge(feed)
    return store.read()


def incremental_baseline_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the segment-hour means with each daily batch, retracting superseded records."""
    feed = read_feed(spark, data_dir)
    baseline = IncrementalBaseline(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed_baseline"
    )
    baseline.start_from(read_traversals(spark, data_dir))
    baseline.apply_daily(feed)
    return baseline.publish().cells()


def daily_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FEED_START,
) -> DataFrame:
    """Compute history features for each new day from the saved state of the previous days."""
    records = merged_records(
        read_traversals(spark, data_dir), read_feed(spark, data_dir)
    )
    history = DailyHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_history"
    )
    history.catch_up(clean_traversals(records), first_day)
    return history.read()

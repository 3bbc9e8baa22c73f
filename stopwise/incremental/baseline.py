"""The segment-hour baseline, updated incrementally from each batch instead of being refitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, to_date

from stopwise.features.encoders import merge_totals
from stopwise.functions.statistics import checksum
from stopwise.incremental.ledger import Ledger
from stopwise.incremental.records import as_messages
from stopwise.models.baseline import SegmentHourBaseline
from stopwise.sources.schemas import to_ddl
from stopwise.sources.scratch import materialize
from stopwise.sources.tables import Table

_KEY_SCHEMA = {"segment_id": "string", "hour": "int"}
_TOTALS_SCHEMA = {**_KEY_SCHEMA, "n_rows": "bigint", "total_sec": "double"}


class IncrementalBaseline:
    """Maintains totals per segment and hour over the latest clean version of each record."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._ledger = Ledger(spark, f"{folder}/ledger", _KEY_SCHEMA)
        self._totals = Table(spark, f"{folder}/totals", to_ddl(_TOTALS_SCHEMA))

    def start_from(self, dump_df: DataFrame) -> None:
        """Bootstrap the totals from a parsed dump, unless they already exist."""
        if not self._totals.exists():
            self.apply(as_messages(dump_df), "dump")

    def apply_daily(self, feed_df: DataFrame) -> None:
        """Apply a parsed feed in daily batches by `received_at`, skipping those already applied.

        Batch labels include a checksum of the message ids, so a second batch for the same day is
        also applied.
        """
        dated_df = feed_df.withColumn("day", to_date("received_at"))
        applied_labels = self._totals.labels()
        day_checksums = dated_df.groupBy("day").agg(checksum("message_id")).collect()
        labels_by_day = {day: f"{day}_{digest}" for day, digest in day_checksums}
        pending_days = sorted(
            day for day, label in labels_by_day.items() if label not in applied_labels
        )
        pending_df = materialize(
            dated_df.filter(col("day").isin(pending_days)), "feed", partition_by="day"
        )
        for day in pending_days:
            self.apply(pending_df.filter(col("day") == day), labels_by_day[day])

    def apply(self, messages_df: DataFrame, label: str) -> None:
        """Apply one batch and save the updated totals. Idempotent for a given label."""
        self._ledger.post(messages_df.withColumn("hour", hour("departure_time")), label)
        # Usually only this batch, but a run may have stopped between the ledger and totals writes.
        for pending_label in self._ledger.labels_after(self._totals.last_label()):
            combined_df = self._totals.read().unionByName(
                self._ledger.changes(pending_label)
            )
            self._totals.replace(
                merge_totals(combined_df, _KEY_SCHEMA).filter("n_rows > 0"),
                pending_label,
            )

    def publish(self) -> SegmentHourBaseline:
        """Save the current totals as a baseline model and return it."""
        return SegmentHourBaseline.from_totals(
            self._totals.read(), f"{self._folder}/model"
        )

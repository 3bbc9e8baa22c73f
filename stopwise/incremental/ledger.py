"""Incremental travel-time totals per group, with retractions for corrected records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from stopwise.features.encoders import merge_totals
from stopwise.incremental.keyed import KeyedTable
from stopwise.incremental.records import superseding
from stopwise.quality.cleaning import is_clean
from stopwise.settings import TRAVEL_TIME
from stopwise.sources.schemas import to_ddl


class Ledger:
    """Tracks the group each record is counted in and the travel time it contributes.

    Each entry also stores the value it retracts, so a batch's delta to the totals can be computed
    from that batch's entries alone, even after a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, groups: Mapping[str, str]
    ) -> None:
        self._groups = list(groups)
        self.record_type = record_ddl = (
            f"struct<{to_ddl(groups)}, {TRAVEL_TIME} double>"
        )
        schema = f"row_id bigint, message_id bigint, counted {record_ddl}, taken_back {record_ddl}"
        self._entries = KeyedTable(spark, path, ["row_id"], schema, col("row_id"))

    def post(self, messages_df: DataFrame, label: str) -> None:
        """Upsert a batch of parsed messages, which must include the group columns."""
        if self._entries.has(label):
            return
        entries_df = superseding(messages_df, self._entries).select(
            "row_id",
            "message_id",
            when(is_clean(), struct(*self._groups, TRAVEL_TIME)).alias("counted"),
            col("replaced.counted").alias("taken_back"),
        )
        self._entries.upsert(entries_df, label)

    def labels_after(self, label: str | None) -> list[str]:
        """Return the labels of batches committed after the given one, oldest first."""
        labels = self._entries.labels()
        return labels[labels.index(label) + 1 :] if label in labels else labels

    def counted(self) -> DataFrame:
        """Return each currently counted `record` as a struct of group columns and travel time."""
        return self._entries.read().selectExpr("counted AS record").dropna()

    def movements(self, label: str) -> DataFrame:
        """Return a batch's changelog: each `record` with `n_rows` 1 if added, -1 if retracted."""
        changelog_expr = "stack(2, 1L, counted, -1L, taken_back) AS (n_rows, record)"
        return self._entries.upserted(label).selectExpr(changelog_expr).dropna()

    def changes(self, label: str, group_cols: Sequence[str] | None = None) -> DataFrame:
        """Return a batch's per-group deltas to `n_rows` and `total_sec`. Both can be negative."""
        total_sec_expr = f"n_rows * record.{TRAVEL_TIME} AS total_sec"
        deltas_df = self.movements(label).selectExpr(
            "record.*", "n_rows", total_sec_expr
        )
        return merge_totals(deltas_df, group_cols or self._groups)

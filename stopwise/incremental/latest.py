"""The latest N records per key, maintained incrementally from ledger inserts and retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, sort_array

from stopwise.incremental.keyed import KeyedTable
from stopwise.incremental.ledger import Ledger
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import last_n_per_group
from stopwise.sources.scratch import materialize

# Extra records buffered per key to replace newer ones that a correction retracts.
SPARE_ROWS = 8


class LatestRecords:
    """Stores each key's `n_rows` and, in `latest`, a contiguous run of its most recent records.

    Records are ordered by the ledger's columns, which must include `row_id`. The full ledger is
    scanned only for keys whose spare records have been exhausted by retractions.
    """

    def __init__(
        self, spark: SparkSession, path: str, ledger: Ledger, key: str, n: int
    ) -> None:
        self._ledger, self._key, self._n = ledger, key, n
        schema = f"{key} string, n_rows bigint, latest array<{ledger.record_type}>"
        self._table = KeyedTable(spark, path, [key], schema)

    def follow(self, label: str) -> None:
        """Apply one ledger batch. Idempotent for a given label."""
        if self._table.has(label):
            return
        merged_df = materialize(
            self._merged(self._ledger.movements(label)), "latest-records"
        )
        needs_refill = expr(f"size(latest) < least({self._n}, n_rows)")
        refill_keys_df = merged_df.filter(needs_refill).drop("latest")
        if not refill_keys_df.isEmpty():
            records_df = self._keyed(self._ledger.counted()).join(
                refill_keys_df, self._key, "left_semi"
            )
            merged_df = merged_df.filter(~needs_refill).unionByName(
                refill_keys_df.join(self._last(records_df), self._key)
            )
        self._table.upsert(merged_df, label)

    def read(self) -> DataFrame:
        """Return the `latest` records, newest first, for every key that has any."""
        non_empty_df = self._table.read().filter("n_rows > 0")
        return non_empty_df.select(
            self._key, F.slice("latest", 1, self._n).alias("latest")
        )

    def _merged(self, changelog_df: DataFrame) -> DataFrame:
        changes_df = self._keyed(changelog_df)
        stored_df = self._table.lookup(changes_df)
        retracted_df = changes_df.filter("n_rows < 0").select("record.row_id")
        retained_df = stored_df.select(self._key, explode("latest").alias("record"))
        retained_df = retained_df.join(
            retracted_df, expr("record.row_id = row_id"), "left_anti"
        )
        candidates_df = self._last(
            retained_df.unionByName(changes_df.filter("n_rows > 0").drop("n_rows"))
        )
        # If the buffer is truncated, exclude late records older than its oldest entry to avoid gaps.
        oldest_expr = (
            "IF(n_rows > size(latest), element_at(latest, -1), NULL) AS oldest"
        )
        combined_df = union_by_name(
            [
                stored_df.selectExpr(self._key, "n_rows", oldest_expr),
                changes_df,
                candidates_df,
            ]
        )
        agg_exprs = (
            "sum(n_rows) AS n_rows",
            "max(oldest) AS oldest",
            "max(latest) AS latest",
        )
        contiguous_expr = (
            "filter(coalesce(latest, array()), row -> oldest IS NULL OR row >= oldest)"
        )
        merged_df = combined_df.groupBy(self._key).agg(*map(expr, agg_exprs))
        return merged_df.selectExpr(self._key, "n_rows", f"{contiguous_expr} AS latest")

    def _keyed(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(f"record.{self._key}", "*").dropna(subset=[self._key])

    def _last(self, records_df: DataFrame) -> DataFrame:
        grouped = last_n_per_group(
            records_df, [self._key], ["record"], self._n + SPARE_ROWS
        ).groupBy(self._key)
        return grouped.agg(
            sort_array(collect_list("record"), asc=False).alias("latest")
        )

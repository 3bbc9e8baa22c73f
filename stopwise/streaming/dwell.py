"""Streaming dwell times per bus, recomputed when a late record falls between two existing ones.

Every stored row includes its predecessor. The rows at or after a bus's earliest new departure,
which can be looked up without scanning older files, therefore provide every possible neighbor of
the new rows except the bus's latest row. That row is stored in a separate, small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, struct

from stopwise.features.dwell import BUS_COLUMN, build_bus_timelines, dwell_seconds
from stopwise.functions.times import epoch_minutes
from stopwise.incremental.keyed import KeyedTable
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import last_n_per_group
from stopwise.quality.cleaning import clean_traversals
from stopwise.settings import TIME_ORDER
from stopwise.sources.schemas import to_ddl
from stopwise.streaming.runner import Pace, held, run_stream

_PASSAGE_COLUMNS = {
    "row_id": "bigint",
    "departure_time": "timestamp_ntz",
    "arrival_time": "timestamp_ntz",
}
_RECORD_COLUMNS = {BUS_COLUMN: "string", **_PASSAGE_COLUMNS}
_LINKED_COLUMNS = {
    **_RECORD_COLUMNS,
    "previous": f"struct<{to_ddl(_PASSAGE_COLUMNS)}>",
    "dwell_sec": "double",
}


def track_dwell(records_df: DataFrame, folder: str, pace: Pace) -> DataFrame:
    """Maintain the predecessor and dwell time of each clean record that has a bus ID."""
    spark = records_df.sparkSession
    departure_minute = epoch_minutes(col("departure_time"))
    dwell_table = KeyedTable(
        spark,
        f"{folder}/dwell",
        [BUS_COLUMN, *TIME_ORDER],
        to_ddl(_LINKED_COLUMNS),
        departure_minute,
    )
    last_seen_table = KeyedTable(
        spark, f"{folder}/last_seen", [BUS_COLUMN], to_ddl(_RECORD_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with held(batch_df):
            last_seen_df = last_seen_table.lookup(batch_df)
            if not dwell_table.has(label):
                dwell_table.upsert(
                    _link_predecessors(
                        batch_df,
                        union_by_name(
                            [_find_predecessors(batch_df, dwell_table), last_seen_df]
                        ),
                    ),
                    label,
                )
            last_seen_table.upsert(
                last_n_per_group(
                    union_by_name([batch_df, last_seen_df]), [BUS_COLUMN], TIME_ORDER
                ),
                label,
            )

    run_stream(
        clean_traversals(records_df)
        .select(*_RECORD_COLUMNS)
        .dropna(subset=[BUS_COLUMN]),
        write_batch,
        folder,
        pace,
    )
    return dwell_table.read().selectExpr(
        "row_id", BUS_COLUMN, "previous.row_id AS prev_row_id", "dwell_sec"
    )


def _find_predecessors(batch_df: DataFrame, dwell_table: KeyedTable) -> DataFrame:
    """Return the predecessors of stored rows at or after their bus's earliest new departure."""
    min_departure = F.min("departure_time")
    lower_bounds_df = batch_df.groupBy(col(BUS_COLUMN).alias("bus")).agg(
        min_departure.alias("since")
    )
    start_minute = batch_df.agg(epoch_minutes(min_departure)).first()[0]
    candidates_df = dwell_table.lookup_from(
        start_minute,
        lower_bounds_df,
        expr(f"{BUS_COLUMN} = bus AND departure_time >= since"),
    )
    return candidates_df.filter("previous IS NOT NULL").select(BUS_COLUMN, "previous.*")


def _link_predecessors(batch_df: DataFrame, neighbors_df: DataFrame) -> DataFrame:
    """Return new rows and their immediate stored successors, with predecessor and dwell time."""
    combined_df = union_by_name(
        [batch_df.withColumn("is_new", lit(True)), neighbors_df]
    )

    def build_lag_columns(window: WindowSpec) -> dict:
        return {
            "previous": lag(struct(*_PASSAGE_COLUMNS)).over(window),
            "follows_new": lag("is_new").over(window),
        }

    lagged_df = (
        build_bus_timelines(combined_df)
        .look_back(1, [*_PASSAGE_COLUMNS, "is_new"], build_lag_columns)
        .rows()
    )
    return (
        lagged_df.filter("is_new OR follows_new")
        .withColumn("dwell_sec", dwell_seconds(col("previous.arrival_time")))
        .select(*_LINKED_COLUMNS)
    )

"""Live arrival forecasts for the remaining stops on each bus's current loop.

A ledger stores the latest version of every record. Three small tables are derived from it: totals
per segment and hour, the latest traversals per segment, and the latest traversal per bus. Each
micro-batch updates only the changed keys. These updates affect nearly every forecast, so the
arrival board, which scales with fleet size rather than history, is then fully recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, xxhash64

from stopwise.features.dwell import BUS_COLUMN
from stopwise.features.encoders import Lookup, merge_totals
from stopwise.features.history import ROLLING_MEAN
from stopwise.features.planned import build_mean_lookups, build_planned_features
from stopwise.features.table import FeatureEncoders
from stopwise.functions.numeric import array_mean
from stopwise.incremental.keyed import KeyedTable
from stopwise.incremental.latest import LatestRecords
from stopwise.incremental.ledger import Ledger
from stopwise.incremental.records import as_messages
from stopwise.models.baseline import CELL_KEYS
from stopwise.models.trees import with_tree_seconds
from stopwise.operators.lookup import join_lookup
from stopwise.session import run_concurrently
from stopwise.settings import TRAVEL_TIME
from stopwise.sources.scratch import materialize
from stopwise.sources.tables import Table
from stopwise.streaming.runner import Pace, held, run_stream

# The first two columns define the chronological sort order.
_RECORD_COLUMNS = {
    "departure_time": "timestamp_ntz",
    "row_id": "bigint",
    "arrival_time": "timestamp_ntz",
    "hour": "int",
    "stop_sequence": "int",
    **dict.fromkeys(["segment_id", BUS_COLUMN, "trip_id", "no_do"], "string"),
}
_TOTALS_SCHEMA = "segment_id string, hour int, n_rows bigint, total_sec double"


class TrafficState:
    """Forecasting state derived from all clean records and persisted in a folder."""

    def __init__(self, spark: SparkSession, folder: str, recent_rows: int) -> None:
        self._spark = spark
        self._ledger = Ledger(spark, f"{folder}/ledger", _RECORD_COLUMNS)
        self._totals = KeyedTable(spark, f"{folder}/totals", CELL_KEYS, _TOTALS_SCHEMA)
        make_latest_table = partial(LatestRecords, spark, ledger=self._ledger)
        self._segments = make_latest_table(
            f"{folder}/segments", key="segment_id", n=recent_rows
        )
        self._buses = make_latest_table(f"{folder}/buses", key=BUS_COLUMN, n=1)

    def post(self, messages_df: DataFrame, label: str) -> None:
        """Apply parsed messages to the state, skipping tables that already committed `label`."""
        self._ledger.post(messages_df.withColumn("hour", hour("departure_time")), label)
        update_fns = self._add_totals, self._segments.follow, self._buses.follow
        run_concurrently(
            self._spark, *(partial(update_fn, label) for update_fn in update_fns)
        )

    def positions(self) -> DataFrame:
        """Return the latest record for each bus."""
        return self._buses.read().selectExpr("inline(latest)")

    def means(self) -> list[Lookup]:
        rolling_mean = array_mean(col(f"latest.{TRAVEL_TIME}")).alias(ROLLING_MEAN)
        totals_df = self._totals.read().filter("n_rows > 0")
        return build_mean_lookups(
            totals_df, self._segments.read().select("segment_id", rolling_mean)
        )

    def _add_totals(self, label: str) -> None:
        changes_df = self._ledger.changes(label, CELL_KEYS)
        totals_df = merge_totals(
            self._totals.lookup(changes_df).unionByName(changes_df), CELL_KEYS
        )
        self._totals.upsert(totals_df, label)


@dataclass(frozen=True)
class Forecaster:
    """The model and reference data that stay fixed while the stream runs."""

    nodes: DataFrame
    encoders: FeatureEncoders
    # One row per `trip_id`, with a `stops` array of (`stop_sequence`, `segment_id`) structs.
    trips: DataFrame
    # Buses whose latest departure is before this date are considered out of service.
    first_day: date

    def board(self, traffic_state: TrafficState) -> DataFrame:
        """Score each bus's trip as a planned loop departing at the bus's latest arrival time."""
        positions_df = traffic_state.positions().filter(
            col("departure_time") >= self.first_day
        )
        legs_df = join_lookup(
            positions_df, self.trips, ["trip_id"], "inner"
        ).selectExpr(
            BUS_COLUMN,
            f"{BUS_COLUMN} AS no_do",
            "trip_id",
            "arrival_time AS planned_departure",
            "struct(no_do, row_id, stop_sequence) AS position",
            "inline(stops)",
        )
        legs_df = materialize(
            legs_df.withColumn("leg_id", xxhash64(BUS_COLUMN, "stop_sequence")), "legs"
        )
        features_df = build_planned_features(
            legs_df, traffic_state.means(), self.encoders
        )
        remaining_legs_df = features_df.filter("stop_sequence > position.stop_sequence")
        trip_window = Window.partitionBy(BUS_COLUMN).orderBy("stop_sequence")
        return with_tree_seconds(remaining_legs_df, self.nodes, "pred_sec").select(
            BUS_COLUMN,
            "stop_sequence",
            "position.no_do",
            col("position.row_id").alias("last_row_id"),
            "segment_id",
            "pred_sec",
            F.sum("pred_sec").over(trip_window).alias("arrive_offset_sec"),
        )


def track_arrivals(
    dump_df: DataFrame,
    messages_df: DataFrame,
    forecaster: Forecaster,
    folder: str,
    pace: Pace,
) -> DataFrame:
    """Maintain `<folder>/board` from an initial dump and a stream of new and corrected records."""
    spark = messages_df.sparkSession
    traffic_state = TrafficState(spark, folder, forecaster.encoders.recent_rows)
    board_table = Table(spark, f"{folder}/board")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with held(batch_df):
            traffic_state.post(batch_df, label)
        board_table.replace(forecaster.board(traffic_state), label)

    traffic_state.post(as_messages(dump_df), "dump")
    run_stream(messages_df, write_batch, folder, pace)
    return (
        board_table.read()
        if board_table.exists()
        else board_table.replace(forecaster.board(traffic_state))
    )

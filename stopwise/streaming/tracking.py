"""Live aggregates over a stream of parsed tracking records, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    sort_array,
    struct,
    when,
)

from stopwise.incremental.keyed import KeyedTable
from stopwise.operators.summaries import union_by_name
from stopwise.operators.windows import last_n_per_group
from stopwise.quality.cleaning import clean_traversals, is_clean
from stopwise.settings import ROLLING_WINDOW_ROWS, TIME_ORDER, TRAVEL_TIME
from stopwise.sources.schemas import to_ddl
from stopwise.streaming.runner import Pace, held, run_stream

_RECENT_COLUMNS = {
    "segment_id": "string",
    "n_rows": "bigint",
    "latest": f"array<struct<departure_time timestamp_ntz, row_id bigint, {TRAVEL_TIME} double>>",
    "last_row_id": "bigint",
    "last_departure": "timestamp_ntz",
    "recent_mean_sec": "double",
}


def track_recent_means(
    records_df: DataFrame,
    folder: str,
    pace: Pace,
    recent_rows: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Maintain each segment's row count and the rolling mean of its latest travel times."""
    path = f"{folder}/segments"
    table = KeyedTable(
        records_df.sparkSession, path, ["segment_id"], to_ddl(_RECENT_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(
            _merge_recent_state(table.lookup(batch_df), batch_df, recent_rows), label
        )

    travel_times_df = clean_traversals(records_df).select(
        "segment_id", *TIME_ORDER, TRAVEL_TIME
    )
    run_stream(travel_times_df, write_batch, folder, pace)
    return table.read().drop("latest")


def _merge_recent_state(
    state_df: DataFrame, batch_df: DataFrame, recent_rows: int
) -> DataFrame:
    counts_df = batch_df.groupBy("segment_id").agg(count("*").alias("n_rows"))
    batch_latest_df = last_n_per_group(
        batch_df, ["segment_id"], TIME_ORDER, recent_rows
    ).select("segment_id", array(struct(*TIME_ORDER, TRAVEL_TIME)).alias("latest"))
    # Bounded at 2 * `recent_rows` entries per segment: the stored state plus the current batch.
    candidates = sort_array(flatten(collect_list("latest")), asc=False)
    latest = F.slice(candidates, 1, recent_rows)
    total_expr = (
        f"aggregate(latest.{TRAVEL_TIME}, 0D, (total, seconds) -> total + seconds)"
    )
    return (
        union_by_name([state_df, counts_df, batch_latest_df])
        .groupBy("segment_id")
        .agg(F.sum("n_rows").alias("n_rows"), latest.alias("latest"))
        .selectExpr(
            "*",
            "latest[0].row_id AS last_row_id",
            "latest[0].departure_time AS last_departure",
            f"{total_expr} / size(latest) AS recent_mean_sec",
        )
    )


def track_loop_totals(records_df: DataFrame, folder: str, pace: Pace) -> DataFrame:
    """Maintain each loop's segment count, gap flag, start time and total travel time.

    The state for a loop stores only distinct stop numbers, so duplicate records do not grow it.
    """
    has_gap_expr = "size(stops) <= bigint(array_max(stops)) - array_min(stops)"
    loops_df = (
        records_df.dropna(subset=["no_do"])
        .groupBy("no_do")
        .agg(
            count("*").alias("loop_n_segments"),
            collect_set("stop_sequence").alias("stops"),
            count_if(is_clean()).alias("n_clean_rows"),
            F.min(when(is_clean(), col("departure_time"))).alias("loop_start"),
            F.sum(when(is_clean(), col(TRAVEL_TIME))).alias("total_sec"),
        )
        .selectExpr(
            "no_do",
            "loop_n_segments",
            f"coalesce({has_gap_expr}, false) AS is_gap_suspected",
            "n_clean_rows",
            "loop_start",
            "total_sec",
        )
    )
    table = KeyedTable(
        records_df.sparkSession,
        f"{folder}/loops",
        ["no_do"],
        to_ddl(dict(loops_df.dtypes)),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with held(batch_df):
            table.upsert(batch_df, label)

    run_stream(loops_df, write_batch, folder, pace, mode="update")
    return table.read()

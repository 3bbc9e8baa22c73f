"""Infer each route variant's stops from the records and measure how often tracking misses them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stopwise.functions.numeric import percent
from stopwise.operators.summaries import union_by_name
from stopwise.sources.scratch import materialize

STOP_KEYS = ["trip_id", "stop_sequence"]


def most_frequent_segments(records: DataFrame) -> DataFrame:
    """Return the most frequent `segment_id` per trip and stop, breaking ties by lowest ID."""
    counts = (
        records.dropna(subset=["no_do", *STOP_KEYS])
        .groupBy(*STOP_KEYS, "segment_id")
        .count()
    )
    mode_expr = "min(struct(-count, segment_id)) FILTER (WHERE segment_id IS NOT NULL)"
    return counts.groupBy(*STOP_KEYS).agg(
        expr(mode_expr)["segment_id"].alias("segment_id")
    )


def missed_stops(records: DataFrame) -> DataFrame:
    """Count, per trip and stop, the loops that were recorded there and those that passed unrecorded.

    A loop passes every stop between its first and last on the trip. A record under any trip counts
    as an observation of that stop. Passes are computed as a running sum over the stops, which
    avoids exploding each loop's stop range.
    """
    valid_df = records.dropna(subset=["no_do", "stop_sequence"])
    visits = materialize(valid_df.select("no_do", *STOP_KEYS).distinct(), "visits")
    range_aggs = F.min("stop_sequence").alias("first"), F.max("stop_sequence").alias(
        "last"
    )
    stop_ranges = (
        visits.dropna()
        .groupBy("no_do", "trip_id")
        .agg(*range_aggs)
        .filter("first < last")
    )
    observed_stops = (
        visits.select("no_do", "stop_sequence").distinct().join(stop_ranges, "no_do")
    )
    events = {
        "n_recorded": visits.dropna(),
        "n_begun": stop_ranges.withColumnRenamed("first", "stop_sequence"),
        "n_ended": stop_ranges.withColumnRenamed("last", "stop_sequence"),
        "n_seen": observed_stops.filter(
            "first < stop_sequence AND stop_sequence < last"
        ),
    }
    event_flags = union_by_name(
        df.select(*STOP_KEYS, lit(1).alias(name)) for name, df in events.items()
    )
    counts = event_flags.groupBy(*STOP_KEYS).agg(
        *(count(name).alias(name) for name in events)
    )
    trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    n_passed = F.sum(expr("n_begun - n_ended")).over(trip_window) - col("n_begun")
    missed_df = counts.select(
        *STOP_KEYS, "n_recorded", (n_passed - col("n_seen")).alias("n_missed")
    )
    pct_missed = percent(col("n_missed"), expr("n_recorded + n_missed"))
    return (
        most_frequent_segments(records)
        .join(missed_df, STOP_KEYS)
        .withColumn("pct_missed", pct_missed)
    )

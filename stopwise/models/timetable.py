"""Baseline forecasts for planned loops that have not yet run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stopwise.functions.times import seconds_between
from stopwise.models.baseline import UNKNOWN_HOUR, SegmentHourBaseline
from stopwise.operators.lookup import join_lookup
from stopwise.sources.scratch import materialize

# More legs than a bus drives in an hour. A loop that exceeds this just takes another iteration.
_LEGS_PER_ITERATION = 128
_ARRIVALS_SCHEMA = (
    "leg_id bigint, no_do string, stop_sequence int,"
    " depart_offset_sec double, hour int, pred_sec double"
)


def forecast_loops(legs_df: DataFrame, baseline: SegmentHourBaseline) -> DataFrame:
    """Predict each planned loop's driving time and count the legs that used a fallback mean."""
    with_hour_df = legs_df.withColumn("hour", F.hour("planned_departure"))
    return (
        baseline.predict(with_hour_df, "leg_id")
        .groupBy("no_do")
        .agg(
            F.min("planned_departure").alias("planned_start"),
            count("*").alias("n_legs"),
            F.sum("pred_sec").alias("pred_total_sec"),
            expr("count_if(level = 'segment') AS n_segment_fallbacks"),
            expr("count_if(level = 'global') AS n_global_fallbacks"),
        )
    )


def roll_forward(legs_df: DataFrame, baseline: SegmentHourBaseline) -> DataFrame:
    """Predict each leg's departure and arrival, in seconds after its loop's planned start.

    Each arrival determines the next leg's hour and therefore its prediction. A window function
    cannot express this recurrence, so the legs are sorted by loop and streamed through a stateful
    scan that tracks a single running offset.
    """
    starts_df = legs_df.groupBy("no_do").agg(F.min("planned_departure").alias("start"))
    second_of_day = seconds_between(
        expr("CAST(date(start) AS TIMESTAMP_NTZ)"), col("start")
    )
    starts_df = materialize(
        starts_df.select("no_do", second_of_day.alias("start_sec")), "loops"
    )
    with_start_df = join_lookup(legs_df, starts_df, ["no_do"], spread_by="leg_id")
    return (
        baseline.predict_every_hour(with_start_df, "leg_id", together="no_do")
        .select("leg_id", "no_do", "stop_sequence", "start_sec", "hourly_sec")
        .sortWithinPartitions("no_do", "stop_sequence", "leg_id")
        .mapInArrow(_simulate_batches, _ARRIVALS_SCHEMA)
        .withColumn("arrive_offset_sec", expr("depart_offset_sec + pred_sec"))
    )


def _simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Simulate legs batch by batch. Null start times and predictions propagate as NaN internally."""
    current_loop, offset = None, 0.0
    for batch in batches:
        loop_codes = batch["no_do"].dictionary_encode().indices.to_numpy()
        first_legs = np.flatnonzero(np.diff(loop_codes, prepend=-1))
        hourly_sec = batch["hourly_sec"].flatten().to_numpy(zero_copy_only=False)
        start_sec = batch["start_sec"].to_numpy(zero_copy_only=False)
        offset = offset if batch["no_do"][0].as_py() == current_loop else 0.0
        offsets, hours, predictions = _simulate_legs(
            hourly_sec.reshape(len(batch), -1), start_sec, first_legs, offset
        )
        current_loop = batch["no_do"][-1].as_py()
        offset = offsets[-1] + predictions[-1]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("leg_id", "no_do", "stop_sequence")},
                "depart_offset_sec": pa.array(offsets, pa.float64(), from_pandas=True),
                "hour": pa.array(hours, pa.float64(), from_pandas=True).cast(
                    pa.int32()
                ),
                "pred_sec": pa.array(predictions, pa.float64(), from_pandas=True),
            }
        )


def _simulate_legs(
    hourly_sec: np.ndarray, start_sec: np.ndarray, first_legs: np.ndarray, offset: float
) -> np.ndarray:
    """Return each leg's departure offset, hour and prediction. The first loop resumes at `offset`.

    Vectorized across loops. Each iteration takes a cumulative sum over a loop's next legs assuming
    a fixed hour, then accepts those that depart within that hour, advancing the loop by an hour.
    """
    result = np.empty((3, len(start_sec)))
    n_legs = len(start_sec)
    cursors, ends = first_legs, np.append(first_legs[1:], n_legs)
    elapsed = np.append(offset, np.zeros(len(first_legs) - 1))
    while len(cursors):
        leg_idx = cursors[:, None] + np.arange(
            min(_LEGS_PER_ITERATION, 2 * n_legs // len(cursors))
        )
        hour = (start_sec[cursors] + elapsed)[:, None] // 3600 % 24
        hour_idx = np.nan_to_num(hour, nan=UNKNOWN_HOUR).astype(int)
        pred_sec = hourly_sec[leg_idx.clip(max=n_legs - 1), hour_idx]
        offsets = np.column_stack([elapsed, pred_sec]).cumsum(axis=1)
        same_hour = (
            (start_sec[cursors, None] + offsets[:, :-1]) // 3600 % 24 == hour
        ) | np.isnan(hour)
        is_valid = np.logical_and.accumulate(
            same_hour & (leg_idx < ends[:, None]), axis=1
        )
        n_valid = is_valid.sum(axis=1)
        result[:, leg_idx[is_valid]] = (
            offsets[:, :-1][is_valid],
            hour.repeat(n_valid),
            pred_sec[is_valid],
        )
        cursors, elapsed = cursors + n_valid, offsets[np.arange(len(cursors)), n_valid]
        cursors, ends, elapsed = [
            array[cursors < ends] for array in (cursors, ends, elapsed)
        ]
    return result

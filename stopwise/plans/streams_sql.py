"""DuckDB reference queries for the final results of `streams`, computed as a single batch."""

from stopwise.plans.common_sql import (
    BASELINE_LEVEL,
    BASELINE_MEANS,
    BASELINE_SECONDS,
    JOIN_BASELINE,
    VERDICT_EXPR,
    WITH_CLEAN,
)
from stopwise.plans.deliveries_sql import IS_CLEAN, WITH_FEED
from stopwise.plans.features_sql import WITH_FEATURES
from stopwise.plans.forecasts_sql import WITH_FORECASTS
from stopwise.plans.profiling_sql import TRIP_STOPS_CTE
from stopwise.plans.scoring_sql import calendar_features_sql, tree_forecasts_sql

STREAM_FEED_INGEST = f"{WITH_FEED} SELECT *, {VERDICT_EXPR} AS verdict FROM messages"

STREAM_BASELINE_SCORING = f"""{WITH_FEED}, {BASELINE_MEANS}
SELECT message_id, row_id, segment_id, departure_time, {BASELINE_SECONDS} AS pred_sec,
    {BASELINE_LEVEL} AS level
FROM (SELECT *, hour(departure_time) AS hour FROM messages) {JOIN_BASELINE}
WHERE departure_time IS NOT NULL"""

STREAM_SLOW_ALERTS = f"""{WITH_FEED}
SELECT message_id, row_id, segment_id, departure_time, traveling_time_sec, segment_hour_mean,
    (traveling_time_sec - segment_hour_mean) / (spread + 1) AS z_score
FROM (SELECT *, hour(departure_time) AS hour FROM messages WHERE {IS_CLEAN}) JOIN (
    SELECT segment_id, hour, avg(y) AS segment_hour_mean, stddev_samp(y) AS spread
    FROM clean GROUP BY ALL
) USING (segment_id, hour) WHERE z_score > 3"""

STREAM_HOURLY_CONGESTION = f"""{WITH_FEED}
SELECT segment_id, date_trunc('hour', departure_time) AS hour_start, count(*) AS n_rows,
    avg(traveling_time_sec) AS mean_sec, mean_sec / nullif(max(m) + 1, 0) AS congestion_index
FROM newest LEFT JOIN (
    SELECT segment_id, median(y) AS m FROM clean WHERE is_rush_hour = 0 GROUP BY segment_id
) USING (segment_id) WHERE {IS_CLEAN} GROUP BY segment_id, hour_start"""

STREAM_SEGMENT_RECENT_MEAN = f"""{WITH_CLEAN}
SELECT segment_id, count(*) AS n_rows, arg_min(row_id, age) AS last_row_id,
    max(departure_time) AS last_departure, avg(y) FILTER (age <= 5) AS recent_mean_sec
FROM (
    SELECT *, rank() OVER (PARTITION BY segment_id ORDER BY departure_time DESC, row_id DESC) AS age
    FROM clean
) GROUP BY segment_id"""

STREAM_BUS_DWELL = f"""{WITH_FEATURES}
SELECT row_id, bus_body_no,
    lag(row_id) OVER (PARTITION BY bus_body_no ORDER BY departure_time, row_id) AS prev_row_id,
    dwell_sec
FROM clean JOIN stood USING (row_id)"""

STREAM_LOOP_TOTALS = f"""{WITH_CLEAN}
SELECT shapes.*, count(y) AS n_clean_rows, min(departure_time) AS loop_start, sum(y) AS total_sec
FROM shapes LEFT JOIN clean USING (no_do) GROUP BY ALL"""

STREAM_FORECAST_MONITOR = f"""{WITH_FORECASTS}
SELECT model_name, departure_time::DATE AS departure_date, count(*) AS n_rows,
    avg(abs(y - p)) AS mae_s, sqrt(avg((y - p) ** 2)) AS rmse_s, avg(p - y) AS bias_s
FROM matched GROUP BY ALL"""

STREAM_ARRIVAL_BOARD = f"""{WITH_FEATURES}, {TRIP_STOPS_CTE}, past AS (
    {WITH_FEED} FROM merged_clean
), positions AS (
    FROM past WHERE bus_body_no IS NOT NULL AND departure_time >= '2026-03-01'
    QUALIFY rank() OVER (PARTITION BY bus_body_no ORDER BY departure_time DESC, row_id DESC) = 1
), legs AS (
    SELECT bus_body_no, no_do, row_id AS last_row_id, positions.stop_sequence AS reached, stops.*,
        {calendar_features_sql("arrival_time")}
    FROM positions JOIN stops USING (trip_id)
), trips AS (
    SELECT trip_id, count(*) AS loop_n_segments, max(stop_sequence) AS last_stop,
        count(*) <= last_stop::BIGINT - min(stop_sequence) AS is_gap_suspected
    FROM stops GROUP BY trip_id
), hours AS (
    SELECT segment_id, hour, avg(y) AS hourly FROM past GROUP BY ALL
), lately AS (
    SELECT segment_id, list_avg(list(y ORDER BY departure_time DESC, row_id DESC)[:5]) AS recent
    FROM past GROUP BY segment_id
), ahead AS MATERIALIZED (
    SELECT legs.*, loop_n_segments, is_gap_suspected,
        if(last_stop = 0, NULL, least(greatest(stop_sequence / last_stop, 0), 1)) AS trip_progress,
        coalesce(hourly, (SELECT avg(y) FROM past)) AS baseline_segment_hour,
        coalesce(recent, (SELECT avg(y) FROM past)) AS rolling_mean_segment_5,
        (SELECT median(dwell_sec) FROM stood WHERE split = 'train') AS time_since_prev_arrival_sec,
        coalesce(spread, (SELECT stddev_samp(y) FROM train)) AS segment_volatility,
        coalesce(segment_rank - 1, -1) AS segment_id_code,
        coalesce(trip_rank - 1, -1) AS trip_id_code,
        coalesce(bus_mean, (SELECT avg(y) FROM train)) AS bus_encoded
    FROM legs JOIN trips USING (trip_id) LEFT JOIN hours USING (segment_id, hour)
        LEFT JOIN lately USING (segment_id) LEFT JOIN known_segments USING (segment_id)
        LEFT JOIN known_trips USING (trip_id) LEFT JOIN known_buses USING (bus_body_no)
    WHERE stop_sequence > reached
), {tree_forecasts_sql("ahead", "bus_body_no, stop_sequence")}
SELECT bus_body_no, stop_sequence, no_do, last_row_id, segment_id, forecast_sec AS pred_sec,
    sum(forecast_sec) OVER (PARTITION BY bus_body_no ORDER BY stop_sequence) AS arrive_offset_sec
FROM ahead JOIN forecasts USING (bus_body_no, stop_sequence)"""

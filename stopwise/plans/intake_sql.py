"""DuckDB reference queries for the `intake` jobs."""

from stopwise.plans.common_sql import VERDICT_EXPR, WITH_CLEAN

INGEST_TRACKING_DUMP = f"{WITH_CLEAN} SELECT *, {VERDICT_EXPR} AS verdict FROM parsed"

VALIDATE_TRACKING_DUMP = f"""{WITH_CLEAN}
SELECT count(*) AS n_rows, count(DISTINCT no_do) AS n_no_do, count(DISTINCT trip_id) AS n_trip_id,
    count(DISTINCT segment_id) AS n_segment_id, count(DISTINCT route_code) AS n_route_code,
    11 * count(*) - count(bus_body_no) - count(segment_id) - count(route_code) - count(trip_id)
        - count(stop_sequence) - count(y) - count(from_arrival_time_str) - count(arrival_time)
        - count(average_time_sec) - count(no_do) - count(departure_time) AS nulls_total,
    min(departure_time) AS time_min, max(departure_time) AS time_max,
    max(abs(duration - y)) AS max_diff_sec,
    count(*) FILTER (abs(duration - y) >= 2) AS n_mismatch,
    count(*) FILTER (duration < 0) AS n_negative,
    count(*) FILTER (duration IS NULL) AS n_no_duration,
    (SELECT median(loop_n_segments) FROM shapes) AS median_segments_per_loop,
    n_mismatch + n_negative + n_no_duration = 0 AS is_valid
FROM records"""

LOOP_GAP_FLAGS = f"""{WITH_CLEAN}
SELECT row_id, no_do, stop_sequence, is_gap_suspected, loop_n_segments
FROM traversals LEFT JOIN shapes USING (no_do)"""

OUTLIER_REMOVAL = f"""{WITH_CLEAN}
SELECT count(*) AS rows_before, count(*) FILTER (y <= 3600) AS rows_after,
    rows_before - rows_after AS rows_dropped,
    round_even(100 * rows_dropped / nullif(rows_before, 0), 3) AS pct_dropped,
    3600 AS max_sec_threshold
FROM records"""

LOOP_TIME_SPLIT = f"""{WITH_CLEAN}
SELECT row_id, no_do, loop_start, split, fold, is_complete AS is_sequence_ready FROM clean"""

SPLIT_SUMMARY = f"""{WITH_CLEAN}
SELECT split, count(*) AS n_rows, count(DISTINCT no_do) AS n_loops,
    count(DISTINCT no_do) FILTER (is_complete) AS n_complete_loops,
    min(departure_time)::DATE AS first_date, max(departure_time)::DATE AS last_date,
    100 * count(nullif(average_time_sec, 0)) / count(*) AS pct_ratio_filled,
    (SELECT count(*) FROM (
        SELECT no_do FROM train INTERSECT SELECT no_do FROM clean WHERE split = 'test'
    )) AS n_shared_loops
FROM clean GROUP BY split"""

"""DuckDB reference queries for the `features` jobs."""

from stopwise.plans.common_sql import WITH_HISTORY
from stopwise.settings import FEATURES

_FEATURES_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)

WITH_FEATURES = f"""{WITH_HISTORY}, stood AS (
    SELECT row_id, split, date_diff('microsecond', lag(arrival_time) OVER (
            PARTITION BY bus_body_no ORDER BY departure_time, row_id
        ), departure_time) / 1e6 AS waited,
        CASE WHEN waited < 0 THEN 0 WHEN waited > 86400 THEN 86400 ELSE waited END AS dwell_sec
    FROM clean WHERE bus_body_no IS NOT NULL
), known_segments AS (
    SELECT segment_id, stddev_samp(y) AS spread, rank() OVER (ORDER BY segment_id) AS segment_rank
    FROM train GROUP BY segment_id
), known_trips AS (
    SELECT trip_id, rank() OVER (ORDER BY trip_id) AS trip_rank
    FROM train WHERE trip_id IS NOT NULL GROUP BY trip_id
), known_buses AS (
    SELECT bus_body_no, (sum(y) + 20 * (SELECT avg(y) FROM train)) / (count(*) + 20) AS bus_mean
    FROM train GROUP BY bus_body_no
), features AS (
    SELECT history.*, (isodow(departure_time) - 1)::INT AS day_of_week,
        (isodow(departure_time) >= 6)::INT AS is_weekend,
        sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
        max(stop_sequence) OVER (PARTITION BY no_do) AS last_stop,
        if(last_stop = 0, NULL, least(greatest(stop_sequence / last_stop, 0), 1)) AS trip_progress,
        y / nullif(average_time_sec, 0) AS deviation_ratio,
        y / nullif(baseline_segment_hour, 0) AS deviation_ratio_clean,
        CASE WHEN y > -1 THEN ln(1 + y) END AS log_traveling_time,
        coalesce(dwell_sec, (SELECT median(dwell_sec) FROM stood WHERE split = 'train'))
            AS time_since_prev_arrival_sec,
        coalesce(spread, (SELECT stddev_samp(y) FROM train)) AS segment_volatility,
        coalesce(segment_rank - 1, -1)::INT AS segment_id_code,
        coalesce(trip_rank - 1, -1)::INT AS trip_id_code,
        coalesce(bus_mean, (SELECT avg(y) FROM train)) AS bus_encoded
    FROM history LEFT JOIN stood USING (row_id) LEFT JOIN known_segments USING (segment_id)
        LEFT JOIN known_trips USING (trip_id) LEFT JOIN known_buses USING (bus_body_no)
), matrix AS (
    SELECT row_id, no_do, split, {_FEATURES_AS_DOUBLES}, log_traveling_time, traveling_time_sec FROM features
), feature_names AS (
    SELECT unnest({list(FEATURES)}) AS feature
), feature_values AS (
    SELECT row_id, split, traveling_time_sec AS y, unnest({list(FEATURES)}) AS feature,
        unnest([{", ".join(FEATURES)}]) AS x
    FROM matrix
)"""

TRAINING_READY_TABLE = f"""{WITH_FEATURES}
SELECT row_id, bus_body_no, segment_id, route_code, trip_id, stop_sequence, traveling_time_sec,
    from_arrival_time_str, arrival_time, average_time_sec, no_do, departure_time, is_gap_suspected,
    loop_n_segments, hour, day_of_week, is_weekend, is_rush_hour, hour_sin, hour_cos,
    baseline_segment_hour, rolling_mean_segment_5, trip_progress, deviation_ratio,
    deviation_ratio_clean, log_traveling_time, time_since_prev_arrival_sec, segment_volatility,
    segment_id_code, trip_id_code, bus_encoded, split
FROM features"""

DESIGN_MATRIX = f"{WITH_FEATURES} SELECT * FROM matrix"

TRAINING_TABLE_PREVIEW = f"""{WITH_FEATURES}
SELECT listing, place::INT AS place, row_id, no_do, stop_sequence, segment_id, departure_time,
    traveling_time_sec, is_gap_suspected, trip_progress, baseline_segment_hour,
    rolling_mean_segment_5, deviation_ratio
FROM (
    SELECT 'time' AS listing, rank() OVER (ORDER BY departure_time, row_id) AS place, *
    FROM features
    UNION ALL SELECT 'loop', rank() OVER (ORDER BY no_do, stop_sequence, row_id), * FROM features
) WHERE place <= 5"""

CALENDAR_AND_PROGRESS_FEATURES = f"""{WITH_FEATURES}
SELECT row_id, hour, day_of_week, is_weekend, is_rush_hour, hour_sin, hour_cos, trip_progress
FROM features"""

EXPANDING_SEGMENT_HOUR_MEAN = f"""{WITH_HISTORY}
SELECT row_id, segment_id, hour, baseline_segment_hour FROM history"""

ROLLING_SEGMENT_MEAN = f"""{WITH_HISTORY}
SELECT row_id, segment_id, rolling_mean_segment_5 FROM history"""

DEVIATION_RATIOS = f"""{WITH_FEATURES}
SELECT row_id, deviation_ratio, deviation_ratio_clean, log_traveling_time FROM features"""

BUS_DWELL_TIME = f"""{WITH_FEATURES}
SELECT row_id, bus_body_no, time_since_prev_arrival_sec FROM features"""

BUS_TARGET_ENCODING = f"""{WITH_FEATURES}
SELECT row_id, bus_body_no, split, bus_encoded FROM features"""

BUS_SEGMENT_ENCODING = f"""{WITH_HISTORY}
SELECT row_id, bus_body_no, segment_id, coalesce(n, 0) AS n_train_rows,
    (coalesce(total, 0) + 20 * (SELECT avg(y) FROM train)) / (n_train_rows + 20)
        AS bus_segment_encoded
FROM clean LEFT JOIN (
    SELECT bus_body_no, segment_id, count(*) AS n, sum(y) AS total FROM train GROUP BY ALL
) USING (bus_body_no, segment_id)"""

SEGMENT_VOLATILITY_FEATURE = f"""{WITH_FEATURES}
SELECT row_id, segment_id, split, segment_volatility FROM features"""

CATEGORY_CODES = f"""{WITH_FEATURES}
SELECT row_id, segment_id, trip_id, segment_id_code, trip_id_code FROM features"""

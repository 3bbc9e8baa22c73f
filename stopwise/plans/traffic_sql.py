"""DuckDB reference queries for the jobs in `traffic`."""

from stopwise.plans.common_sql import WITH_CLEAN, WITH_HISTORY, pearson_sql

INDICATORS_CTE = """indicated AS (
    SELECT *,
        median(y) FILTER (is_rush_hour = 0) OVER (PARTITION BY segment_id) AS freeflow_median,
        y / nullif(freeflow_median + 1, 0) AS congestion_index,
        avg(y) OVER (PARTITION BY segment_id, hour) AS segment_hour_mean,
        stddev_samp(y) OVER (PARTITION BY segment_id, hour) AS segment_hour_std,
        (y - segment_hour_mean) / (segment_hour_std + 1) AS z_score_segment_hour,
        if(z_score_segment_hour > 3, 1, 0) AS is_anomaly_slow
    FROM clean
)"""

OFFPEAK_CTE = """offpeak AS (
    SELECT row_id, segment_id,
        avg(y) FILTER (split = 'train' AND hour >= 11 AND hour < 14) OVER (PARTITION BY segment_id)
            AS offpeak_mean_sec,
        baseline_segment_hour / nullif(offpeak_mean_sec, 0) AS congestion_idx
    FROM history
)"""

CHRONIC_CTE = """chronic AS (
    SELECT *, mean_sec / nullif(global_mean_sec, 0) AS chronic_index
    FROM (
        SELECT segment_id, count(*) AS n_rows, avg(y) AS mean_sec,
            (SELECT avg(y) FROM clean) AS global_mean_sec
        FROM clean GROUP BY segment_id
    )
)"""

HEADWAYS_CTE = """passages AS (
    SELECT row_id, trip_id, stop_sequence, no_do, departure_time FROM clean
    WHERE trip_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY no_do, trip_id, stop_sequence ORDER BY departure_time, row_id
    ) = 1
), headways AS (
    SELECT *, lag(no_do) OVER at_stop AS prev_no_do,
        date_diff('microsecond', lag(departure_time) OVER at_stop, departure_time) / 1e6
            AS headway_loop_sec,
        headway_loop_sec < 300 AS is_bunched
    FROM passages
    WINDOW at_stop AS (PARTITION BY trip_id, stop_sequence ORDER BY departure_time, row_id)
)"""

DELAYS_CTE = """delays AS (
    SELECT row_id, no_do, y, d1 AS prev_deviation_sec,
        coalesce((3 * d1 + 2 * d2 + d3) / 6, (3 * d1 + 2 * d2) / 5, d1) AS momentum_sec
    FROM (
        SELECT *, lag(y - baseline_segment_hour, 1) OVER along AS d1,
            lag(y - baseline_segment_hour, 2) OVER along AS d2,
            lag(y - baseline_segment_hour, 3) OVER along AS d3
        FROM history WINDOW along AS (PARTITION BY no_do ORDER BY stop_sequence, row_id)
    )
)"""

CONGESTION_ANOMALY_ANALYSIS = f"""{WITH_CLEAN}, {INDICATORS_CTE}
SELECT row_id, segment_id, hour, is_rush_hour, traveling_time_sec, freeflow_median,
    congestion_index, segment_hour_mean, segment_hour_std, z_score_segment_hour, is_anomaly_slow
FROM indicated"""

ANOMALY_RATE = f"""{WITH_CLEAN}, {INDICATORS_CTE}
SELECT count(*) AS n_rows, count(*) FILTER (is_anomaly_slow = 1) AS n_flagged,
    100 * avg(is_anomaly_slow) AS pct_flagged
FROM indicated"""

RUSH_HOUR_STATS = f"""{WITH_CLEAN}
SELECT is_rush_hour, count(*) AS n_rows, avg(y) AS mean_sec, median(y) AS median_sec,
    stddev_samp(y) AS std_sec
FROM clean GROUP BY is_rush_hour"""

BOTTLENECK_SEGMENTS = f"""{WITH_CLEAN}, {INDICATORS_CTE}
SELECT segment_id, rank() OVER (ORDER BY avg(congestion_index) DESC, segment_id)::INT AS place,
    avg(congestion_index) AS avg_congestion_index, median(y) AS median_travel_time,
    freeflow_median, count(*) AS n_rush_rows
FROM indicated WHERE is_rush_hour = 1 AND congestion_index IS NOT NULL
GROUP BY segment_id, freeflow_median HAVING count(*) > 100 QUALIFY place <= 5"""

CONGESTION_CORRELATION_RANKING = f"""{WITH_CLEAN}, {INDICATORS_CTE}, indicators AS (
    SELECT unnest(range(5)) AS number, unnest([
        'is_rush_hour', 'congestion_index', 'z_score_segment_hour', 'is_anomaly_slow',
        'is_gap_suspected'
    ]) AS feature
), measured AS (
    SELECT feature, count(x) AS n_pairs, {pearson_sql("x", "log_y")} AS correlation
    FROM indicators LEFT JOIN (
        SELECT ln(1 + y) AS log_y, unnest(range(5)) AS number, unnest([
            is_rush_hour, congestion_index, z_score_segment_hour, is_anomaly_slow,
            is_gap_suspected::INT
        ]) AS x
        FROM indicated WHERE y > -1
    ) USING (number) GROUP BY feature
)
SELECT feature, rank() OVER (ORDER BY correlation DESC NULLS LAST, feature)::INT AS place, n_pairs,
    correlation
FROM measured"""

OFFPEAK_CONGESTION_INDEX = f"{WITH_HISTORY}, {OFFPEAK_CTE} SELECT * FROM offpeak"

CHRONIC_CONGESTION = f"{WITH_CLEAN}, {CHRONIC_CTE} SELECT * FROM chronic"

LOOP_HEADWAYS = f"{WITH_CLEAN}, {HEADWAYS_CTE} SELECT * FROM headways"

BUNCHING_SUMMARY = f"""{WITH_CLEAN}, {HEADWAYS_CTE}
SELECT if(grouping(trip_id) = 1, 'all', 'trip') AS scope, coalesce(trip_id, '') AS trip_id,
    count(*) AS n_headways, quantile_cont(headway_loop_sec, 0.25) AS p25_sec,
    median(headway_loop_sec) AS median_sec, quantile_cont(headway_loop_sec, 0.75) AS p75_sec,
    quantile_cont(headway_loop_sec, 0.95) AS p95_sec, 100 * avg(is_bunched::INT) AS pct_bunched
FROM headways WHERE headway_loop_sec IS NOT NULL
GROUP BY ROLLUP (headways.trip_id) HAVING count(*) > 0"""

DELAY_PROPAGATION = f"""{WITH_HISTORY}, {DELAYS_CTE}
SELECT count(prev_deviation_sec) AS n_pairs, {pearson_sql("prev_deviation_sec", "y")} AS correlation
FROM delays"""

DELAY_MOMENTUM = f"""{WITH_HISTORY}, {DELAYS_CTE}
SELECT row_id, no_do, prev_deviation_sec, momentum_sec FROM delays"""

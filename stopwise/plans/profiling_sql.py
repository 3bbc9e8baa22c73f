"""DuckDB reference queries for the `profiling` jobs."""

from stopwise.plans.common_sql import WITH_CLEAN, histogram_sql, pearson_sql

EXPLORATION_REPORT = f"""{WITH_CLEAN}, key_counts AS (
    SELECT count(*) AS n_rows, count(DISTINCT route_code) AS n_routes,
        count(DISTINCT trip_id) AS n_trips, count(DISTINCT no_do) AS n_loops,
        count(DISTINCT segment_id) AS n_segments, count(DISTINCT bus_body_no) AS n_buses,
        n_rows / nullif(n_trips, 0) AS rows_per_trip
    FROM records
), loop_sizes AS (
    SELECT min(loop_n_segments) AS loop_size_min, median(loop_n_segments) AS loop_size_median,
        max(loop_n_segments) AS loop_size_max,
        count(*) FILTER (loop_n_segments = 1) AS n_single_row_loops,
        count(*) FILTER (is_gap_suspected) AS n_gap_loops,
        100 * avg(is_gap_suspected::INT) AS pct_gap_loops
    FROM shapes
), sparsity AS (
    SELECT count(*) AS n_cells, 100 * avg((n < 30)::INT) AS pct_cells_under_30,
        100 * avg((n < 10)::INT) AS pct_cells_under_10
    FROM (
        SELECT count(*) AS n FROM records WHERE segment_id IS NOT NULL AND hour IS NOT NULL
        GROUP BY segment_id, hour
    )
)
SELECT *, (SELECT count(DISTINCT departure_time::DATE) FROM records) AS n_days
FROM key_counts POSITIONAL JOIN loop_sizes POSITIONAL JOIN sparsity"""

COLUMN_COMPLETENESS = f"""{WITH_CLEAN}
SELECT column_name, true AS is_present, n_filled, (SELECT count(*) FROM traversals) AS n_rows,
    100 * n_filled / (SELECT nullif(count(*), 0) FROM traversals) AS pct_filled
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_id, departure_time))) FROM parsed)
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled
)"""

AVERAGE_LEAKAGE_AUDIT = f"""{WITH_CLEAN}
SELECT count(*) AS n_rows, count(ratio) AS n_ratios, min(ratio) AS ratio_min,
    median(ratio) AS ratio_median, max(ratio) AS ratio_max,
    100 * avg(if(ratio > 2, 1, 0)) AS pct_above_2,
    100 * avg(if(ratio BETWEEN 0.75 AND 1.25, 1, 0)) AS pct_near_1,
    {pearson_sql("y", "average_time_sec")} AS correlation
FROM (SELECT *, y / nullif(average_time_sec, 0) AS ratio FROM records)"""

_SKEWNESS = (
    "CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END"
)

TARGET_DISTRIBUTION = f"""{WITH_CLEAN}
SELECT count(y) AS n_values, avg(y) AS mean_sec, median(y) AS median_sec, max(y) AS max_sec,
    quantile_cont(y, 0.99) AS p99_sec, quantile_cont(y, 0.995) AS p995_sec,
    quantile_cont(y, 0.999) AS p999_sec,
    p99_sec / 60 AS p99_min, p995_sec / 60 AS p995_min, p999_sec / 60 AS p999_min,
    (SELECT {_SKEWNESS} FROM (SELECT y AS v FROM records)) AS skew_raw,
    (SELECT {_SKEWNESS} FROM (SELECT ln(1 + y) AS v FROM records WHERE y > -1)) AS skew_log
FROM records"""

PROFILE_HISTOGRAMS = f"""{WITH_CLEAN}, charted AS (
    SELECT 'ratio' AS series, 60 AS k, least(greatest(y / average_time_sec, 0), 2.5) AS v
    FROM records WHERE y IS NOT NULL AND average_time_sec != 0
    UNION ALL
    SELECT 'seconds', 60, least(greatest(y, 0), (SELECT quantile_cont(y, 0.99) FROM records))
    FROM records WHERE y IS NOT NULL
    UNION ALL SELECT 'log_seconds', 60, ln(1 + y) FROM records WHERE y > -1
    UNION ALL SELECT 'loop_size', 40, least(loop_n_segments, 40) FROM shapes
) {histogram_sql("charted", "series", "n_values")}"""

_HOUR_COUNTS = ", ".join(
    f"count(*) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24)
)

SEGMENT_HOUR_DENSITY = f"""{WITH_CLEAN}
SELECT segment_id, count(*) AS n_rows, {_HOUR_COUNTS}
FROM records WHERE segment_id IS NOT NULL AND hour IS NOT NULL GROUP BY segment_id"""

OUTLIER_COMPOSITION = f"""{WITH_CLEAN}, outliers AS (
    SELECT hour AS departure_hour, stop_sequence = 1 AS is_first,
        no_do IS NOT NULL AND stop_sequence = max(stop_sequence) OVER (PARTITION BY no_do)
            AS is_last
    FROM records QUALIFY y > 3600
)
SELECT coalesce(departure_hour, -1) AS hour, count(*) AS n_outliers,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM outliers) AS pct_of_outliers,
    100 * avg(if(is_first, 1, 0)) AS pct_first_stop, 100 * avg(if(is_last, 1, 0)) AS pct_last_stop
FROM outliers GROUP BY ROLLUP (departure_hour)
HAVING departure_hour IS NOT NULL OR grouping(departure_hour) = 1"""

BUS_VARIATION = f"""{WITH_CLEAN}
SELECT count(*) AS n_buses, avg(m) AS mean_sec, stddev_samp(m) AS std_sec, min(m) AS min_sec,
    max(m) AS max_sec, max_sec - min_sec AS range_sec, std_sec / nullif(mean_sec, 0) AS variation
FROM (SELECT avg(y) AS m FROM clean WHERE bus_body_no IS NOT NULL GROUP BY bus_body_no)"""

TRIP_STOPS_CTE = """located AS (
    FROM traversals WHERE no_do IS NOT NULL AND stop_sequence IS NOT NULL
), stops AS (
    SELECT trip_id, stop_sequence, first(segment_id ORDER BY n DESC, segment_id) AS segment_id,
        count(DISTINCT no_do) AS n_recorded
    FROM (
        SELECT *, count(segment_id) OVER (PARTITION BY trip_id, stop_sequence, segment_id) AS n
        FROM located WHERE trip_id IS NOT NULL
    ) GROUP BY trip_id, stop_sequence
)"""

MISSED_STOP_REPORT = f"""WITH {TRIP_STOPS_CTE}, misses AS (
    SELECT trip_id, stop_sequence, count(*) AS n
    FROM stops JOIN (
        SELECT trip_id, no_do, min(stop_sequence) AS low, max(stop_sequence) AS high
        FROM located GROUP BY ALL
    ) USING (trip_id) ANTI JOIN located USING (no_do, stop_sequence)
    WHERE low < stop_sequence AND stop_sequence < high GROUP BY ALL
)
SELECT stops.*, coalesce(n, 0) AS n_missed, 100 * n_missed / (n_recorded + n_missed) AS pct_missed
FROM stops LEFT JOIN misses USING (trip_id, stop_sequence)"""

"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs against.

The queries favor readability, using ordinary windows and joins, and share no logic with the jobs.
They expect each input table to be registered as a view of the same name.
"""


def parse_time_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match(trim({column}, ' '), '{pattern}') AND trim({column}) >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast(trim({column}) AS TIMESTAMP) END"


def log_to_seconds_sql(log_seconds: str) -> str:
    return f"exp(least(greatest({log_seconds}, 0), 11)) - 1"


def pearson_sql(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = (
        f"count(DISTINCT {x}) {non_null} > 1 AND count(DISTINCT {y}) {non_null} > 1"
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def model_scores_sql(models_query: str, predictions_table: str) -> str:
    """Build a query for the error metrics of each `model_name` in `models_query`.

    `predictions_table` must have the columns `model_name`, `no_do`, `y` and `p`.
    """
    return f"""
    SELECT contestants.*, per_row.*, per_loop.*
    FROM ({models_query}) contestants,
    LATERAL (
        SELECT count(*) AS n_rows, avg(abs(y - p)) AS mae_s, sqrt(avg((y - p) ** 2)) AS rmse_s,
            avg(100 * abs(y - p) / y) FILTER (y >= 5) AS mape_pct,
            avg(if(y = 0 AND p = 0, 0, 200 * abs(y - p) / (abs(y) + abs(p)))) AS smape_pct
        FROM {predictions_table} WHERE model_name = contestants.model_name
    ) per_row,
    LATERAL (
        SELECT avg(miss) AS loop_mae_s, count(*) AS n_loops
        FROM (
            SELECT model_name, abs(sum(y) - sum(p)) AS miss FROM {predictions_table}
            GROUP BY model_name, no_do HAVING count(*) >= 2
        ) WHERE model_name = contestants.model_name
    ) per_loop"""


def histogram_sql(table: str, group_col: str, count_col: str) -> str:
    """Build a query for an equal-width histogram per `group_col`.

    `table` must have a value column `v` and the number of bins in column `k`.
    """
    return f"""
    SELECT {group_col}, bin_no::INT AS bin_no, lo + (hi - lo) * bin_no / k AS bin_low,
        lo + (hi - lo) * (bin_no + 1) / k AS bin_high, coalesce(n, 0) AS {count_col}
    FROM (
        WITH ranges AS (
            SELECT {group_col}, k, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                max(v) + if(min(v) = max(v), 0.5, 0) AS hi
            FROM {table} GROUP BY ALL
        ), counts AS (
            SELECT {group_col}, least(floor(k * (v - lo) / (hi - lo)), k - 1) AS bin_no, count(*) AS n
            FROM {table} JOIN ranges USING ({group_col}, k) GROUP BY ALL
        )
        FROM (SELECT *, unnest(range(k)) AS bin_no FROM ranges)
            LEFT JOIN counts USING ({group_col}, bin_no)
    )"""


SCORE_COLUMNS = "n_rows, mae_s, rmse_s, mape_pct, loop_mae_s, n_loops"
# Round first: DuckDB's parallel sums can give identical models slightly different float results.
RANK_BY_LOOP_ERROR = "row_number() OVER (ORDER BY round(loop_mae_s, 9) NULLS LAST, model_name)::INT AS place"
NAN_TO_NULL = (
    "if(isnan(traveling_time_sec), NULL, traveling_time_sec) AS traveling_time_sec,"
    " if(isnan(average_time_sec), NULL, average_time_sec) AS average_time_sec"
)

WITH_CLEAN = f"""
WITH RECURSIVE parsed AS (
    SELECT * REPLACE ({NAN_TO_NULL}), {parse_time_sql("from_arrival_time_str")} AS departure_time
    FROM traversals
), records AS (
    SELECT *, traveling_time_sec AS y, hour(departure_time)::INT AS hour,
        (hour(departure_time) BETWEEN 6 AND 9 OR hour(departure_time) BETWEEN 16 AND 19)::INT
            AS is_rush_hour,
        date_diff('microsecond', departure_time, arrival_time) / 1e6 AS duration
    FROM parsed
), shapes AS (
    SELECT no_do, count(*) AS loop_n_segments, coalesce(max(step) > 1, false) AS is_gap_suspected
    FROM (
        SELECT no_do, stop_sequence::BIGINT
            - lag(stop_sequence) OVER (PARTITION BY no_do ORDER BY stop_sequence) AS step
        FROM traversals WHERE no_do IS NOT NULL
    ) GROUP BY no_do
), clean AS (
    SELECT *, min(departure_time) OVER (PARTITION BY no_do) AS loop_start,
        if(loop_start < '2026-02-22', 'train', 'test') AS split,
        CASE WHEN loop_start < '2026-02-19' THEN 'fit'
            WHEN loop_start < '2026-02-22' THEN 'validation' ELSE 'test' END AS fold,
        loop_n_segments > 1 AND NOT is_gap_suspected AS is_complete
    FROM records JOIN shapes USING (no_do)
    WHERE segment_id IS NOT NULL AND stop_sequence IS NOT NULL AND departure_time IS NOT NULL
        AND y <= 3600
), train AS (
    FROM clean WHERE split = 'train'
)"""

WITH_HISTORY = f"""{WITH_CLEAN}, history AS (
    SELECT *,
        coalesce(avg(y) OVER (
            ORDER BY departure_time, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), median(y) OVER ()) AS cold_start,
        coalesce(avg(y) OVER (
            PARTITION BY segment_id, hour ORDER BY departure_time, row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), cold_start) AS baseline_segment_hour,
        coalesce(avg(y) OVER (
            PARTITION BY segment_id ORDER BY departure_time, row_id
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ), cold_start) AS rolling_mean_segment_5
    FROM clean
)"""

# Baseline means and their fallback order: segment-hour, then segment, then global.
# Joining them requires `segment_id` and `hour`.
BASELINE_MEANS = """network AS (
    SELECT count(*) AS n_network, avg(y) AS network_mean FROM train
), segments AS (
    SELECT segment_id, count(*) AS n_segment, avg(y) AS segment_mean FROM train GROUP BY ALL
), cells AS (
    SELECT segment_id, hour, count(*) AS n_cell,
        (sum(y) + 20 * (SELECT network_mean FROM network)) / (count(*) + 20) AS cell_mean
    FROM train GROUP BY segment_id, hour
)"""
JOIN_BASELINE = (
    "LEFT JOIN cells USING (segment_id, hour) LEFT JOIN segments USING (segment_id)"
)
BASELINE_SECONDS = (
    "coalesce(cell_mean, segment_mean, (SELECT network_mean FROM network))"
)
BASELINE_LEVEL = """CASE WHEN cell_mean IS NOT NULL THEN 'segment_hour'
    WHEN segment_mean IS NOT NULL THEN 'segment' ELSE 'global' END"""

VERDICT_EXPR = """CASE WHEN departure_time IS NULL THEN 'no_departure'
    WHEN arrival_time IS NULL THEN 'no_arrival'
    WHEN arrival_time < departure_time THEN 'negative_duration'
    WHEN abs(date_diff('microsecond', departure_time, arrival_time) / 1e6 - traveling_time_sec) >= 2
        THEN 'mismatch'
    ELSE 'ok' END"""

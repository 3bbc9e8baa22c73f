"""DuckDB reference queries for the `scoring` jobs that can be reproduced exactly in SQL."""

from stopwise.plans.common_sql import (
    BASELINE_MEANS,
    BASELINE_SECONDS,
    JOIN_BASELINE,
    log_to_seconds_sql,
    model_scores_sql,
)
from stopwise.plans.features_sql import WITH_FEATURES
from stopwise.settings import FEATURES


def calendar_features_sql(timestamp: str) -> str:
    """Build the select expressions for the six calendar features of a timestamp."""
    hour = f"hour({timestamp})"
    return f"""{hour} AS hour, isodow({timestamp}) - 1 AS day_of_week, isodow({timestamp}) >= 6 AS is_weekend,
        {hour} BETWEEN 6 AND 9 OR {hour} BETWEEN 16 AND 19 AS is_rush_hour,
        sin(2 * pi() * {hour} / 24) AS hour_sin, cos(2 * pi() * {hour} / 24) AS hour_cos"""


def tree_forecasts_sql(features_table: str, key: str) -> str:
    """Build the `forecasts` CTE: the saved tree model's `forecast_sec` for each `key`."""
    feature_cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in FEATURES)
    return f"""descent AS (
        SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no, 0 node_no
        FROM {features_table}
        UNION ALL
        SELECT {key}, tree_no, if(
            coalesce(CASE feature_name {feature_cases} END < threshold, null_goes_left), left_no, right_no)
        FROM descent JOIN tree_nodes USING (tree_no, node_no) JOIN {features_table} USING ({key})
        WHERE left_no != -1
    ), forecasts AS (
        SELECT {key}, {log_to_seconds_sql("sum(leaf_value)")} AS forecast_sec
        FROM descent JOIN tree_nodes USING (tree_no, node_no) WHERE left_no = -1 GROUP BY {key}
    )"""


WITH_TREE_OUTPUTS = f"""{WITH_FEATURES}, walk AS (
    SELECT row_id, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no, 0 AS node_no
    FROM matrix
    UNION ALL
    SELECT walk.row_id, tree_no, if(coalesce(x < threshold, null_goes_left), left_no, right_no)
    FROM walk JOIN tree_nodes USING (tree_no, node_no)
        JOIN feature_values v ON v.row_id = walk.row_id AND feature = feature_name
    WHERE left_no != -1
), outputs AS (
    SELECT row_id, sum(leaf_value) AS pred_log, {log_to_seconds_sql("pred_log")} AS pred_sec
    FROM walk JOIN tree_nodes USING (tree_no, node_no) WHERE left_no = -1 GROUP BY row_id
)"""

SAVED_TREE_SCORING = f"""{WITH_TREE_OUTPUTS}
SELECT row_id, no_do, split, pred_log, pred_sec FROM clean JOIN outputs USING (row_id)"""

_BOTH_MODELS = "SELECT unnest(['baseline', 'saved_trees']) AS model_name"

SAVED_MODEL_EVALUATION = f"""{WITH_TREE_OUTPUTS}, {BASELINE_MEANS}, predictions AS (
    {_BOTH_MODELS}, no_do, y, unnest([{BASELINE_SECONDS}, pred_sec]) AS p
    FROM clean JOIN outputs USING (row_id) {JOIN_BASELINE} WHERE split = 'test' AND is_complete
)
SELECT *, 100 * (1 - loop_mae_s / nullif(first(loop_mae_s) OVER (ORDER BY model_name), 0))
    AS lift_pct
FROM ({model_scores_sql(_BOTH_MODELS, "predictions")})"""

LOOP_START_BACKTEST = f"""{WITH_TREE_OUTPUTS}, {BASELINE_MEANS}, tested AS (
    FROM features WHERE split = 'test' AND is_complete
), known AS (
    SELECT t.row_id, avg(k.y) AS overall,
        avg(k.y) FILTER (k.segment_id = t.segment_id AND k.hour = hour(t.loop_start)) AS hourly,
        list(k.y ORDER BY k.departure_time DESC, k.row_id DESC)
            FILTER (k.segment_id = t.segment_id) AS latest
    FROM tested t JOIN clean k ON k.departure_time < t.loop_start AND k.arrival_time < t.loop_start
    GROUP BY t.row_id
), foreseen AS MATERIALIZED (
    SELECT tested.* REPLACE ({calendar_features_sql("loop_start")},
        coalesce(hourly, overall) AS baseline_segment_hour,
        coalesce(list_avg(latest[:5]), overall) AS rolling_mean_segment_5,
        if(departure_time = loop_start, time_since_prev_arrival_sec,
            (SELECT median(dwell_sec) FROM stood WHERE split = 'train')
        ) AS time_since_prev_arrival_sec)
    FROM tested LEFT JOIN known USING (row_id)
), {tree_forecasts_sql("foreseen", "row_id")}
SELECT no_do, loop_start, count(*) AS n_rows, sum(y) AS actual_sec,
    sum({BASELINE_SECONDS}) AS baseline_sec, sum(pred_sec) AS hindsight_sec,
    sum(forecast_sec) AS forecast_sec
FROM tested JOIN outputs USING (row_id) JOIN forecasts USING (row_id) {JOIN_BASELINE}
GROUP BY no_do, loop_start HAVING count(*) >= 2"""

GAIN_FEATURE_IMPORTANCE = f"""{WITH_FEATURES}, gains AS (
    SELECT feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS mean_gain
    FROM feature_names LEFT JOIN tree_nodes ON feature = feature_name AND left_no != -1
    GROUP BY feature
)
SELECT feature, rank() OVER (ORDER BY mean_gain DESC, feature)::INT AS place, n_splits, mean_gain,
    coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance
FROM gains"""

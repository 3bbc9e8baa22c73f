"""DuckDB reference queries for the `forecasts` jobs."""

from stopwise.plans.common_sql import (
    RANK_BY_LOOP_ERROR,
    SCORE_COLUMNS,
    WITH_CLEAN,
    histogram_sql,
    log_to_seconds_sql,
    pearson_sql,
    model_scores_sql,
)

WITH_FORECASTS = f"""{WITH_CLEAN}, matched AS (
    SELECT *, {log_to_seconds_sql("pred_log")} AS p
    FROM clean JOIN (SELECT DISTINCT * FROM forecast_log WHERE NOT isnan(pred_log)) USING (row_id)
), tested AS (
    FROM matched WHERE split = 'test' AND is_complete
), members AS (
    SELECT a.no_do, a.fold, a.y, a.p AS a, b.p AS b
    FROM matched a JOIN matched b USING (row_id)
    WHERE a.is_complete AND a.model_name = 'alder' AND b.model_name = 'birch'
), weights AS (
    SELECT step_no::INT AS step_no, step_no / 20 AS weight, avg(miss) AS loop_mae_s,
        count(miss) AS n_loops, rank() OVER (ORDER BY avg(miss) NULLS LAST, step_no) = 1 AS is_best
    FROM range(21) steps(step_no) LEFT JOIN (
        SELECT step_no, abs(sum(y) - sum(step_no / 20 * a + (1 - step_no / 20) * b)) AS miss
        FROM (SELECT *, unnest(range(21)) AS step_no FROM members WHERE fold = 'validation')
        GROUP BY step_no, no_do HAVING count(*) >= 2
    ) USING (step_no) GROUP BY step_no
)"""

FORECAST_RESIDUALS = f"""{WITH_FORECASTS}
SELECT row_id, model_name, no_do, y AS actual_sec, p AS pred_sec, p - y AS error_sec FROM matched"""

FORECAST_SEGMENT_METRICS = f"""{WITH_FORECASTS}
SELECT model_name, count(*) AS n_rows, avg(abs(y - p)) AS mae_s, median(abs(y - p)) AS median_ae_s,
    sqrt(avg((y - p) ** 2)) AS rmse_s, avg(100 * abs(y - p) / y) FILTER (y >= 5) AS mape_pct,
    avg(if(y = 0 AND p = 0, 0, 200 * abs(y - p) / (abs(y) + abs(p)))) AS smape_pct
FROM matched WHERE split = 'test' GROUP BY model_name"""

FORECAST_LOOP_ERRORS = f"""{WITH_FORECASTS}
SELECT model_name, no_do, count(*) AS n_rows, sum(y) AS actual_total_sec, sum(p) AS pred_total_sec,
    abs(sum(p) - sum(y)) AS abs_error_sec
FROM matched WHERE is_complete GROUP BY model_name, no_do HAVING count(*) >= 2"""

FORECAST_LEADERBOARD = f"""{WITH_FORECASTS}, shared AS (
    FROM tested QUALIFY count(*) OVER (PARTITION BY row_id)
        = (SELECT count(DISTINCT model_name) FROM forecast_log)
)
SELECT model_name, {RANK_BY_LOOP_ERROR}, {SCORE_COLUMNS}
FROM ({model_scores_sql("SELECT DISTINCT model_name FROM forecast_log", "shared")})"""

FORECAST_ERROR_BY_HOUR = f"""{WITH_FORECASTS}
SELECT model_name, hour, count(*) AS n_rows, avg(abs(y - p)) AS mae_s FROM tested GROUP BY ALL"""

FORECAST_RESIDUAL_HISTOGRAM = f"""{WITH_FORECASTS}, charted AS (
    SELECT model_name, 80 AS k, least(greatest(p - y, -200), 200) AS v FROM tested
) {histogram_sql("charted", "model_name", "n_rows")}"""

FORECAST_ERROR_CORRELATION = f"""{WITH_FORECASTS}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_rows,
    {pearson_sql("a.p - a.y", "b.p - b.y")} AS correlation
FROM tested a JOIN tested b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

BLEND_WEIGHT_SEARCH = f"{WITH_FORECASTS} SELECT * FROM weights"

BLEND_EVALUATION = f"""{WITH_FORECASTS}, mixes AS (
    SELECT 'blend' AS model_name, weight FROM weights WHERE is_best
    UNION ALL VALUES ('alder', 1), ('birch', 0)
), predictions AS (
    SELECT model_name, no_do, y, weight * a + (1 - weight) * b AS p
    FROM mixes JOIN members ON fold = 'test'
)
SELECT model_name, {RANK_BY_LOOP_ERROR}, weight, {SCORE_COLUMNS}
FROM ({model_scores_sql("FROM mixes", "predictions")})"""

RIDGE_STACKING = f"""{WITH_FORECASTS}, ridge AS (
    SELECT count(*) AS n, n * var_pop(a) + 1 AS aa, n * var_pop(b) + 1 AS bb,
        n * covar_pop(a, b) AS ab, n * covar_pop(a, y) AS ya, n * covar_pop(b, y) AS yb,
        (ya * bb - yb * ab) / (aa * bb - ab * ab) AS weight_alder,
        (yb * aa - ya * ab) / (aa * bb - ab * ab) AS weight_birch,
        avg(y) - weight_alder * avg(a) - weight_birch * avg(b) AS intercept, 'ridge' AS model_name
    FROM members WHERE fold = 'validation'
), predictions AS (
    SELECT model_name, no_do, y, intercept + weight_alder * a + weight_birch * b AS p
    FROM ridge JOIN members ON fold = 'test'
)
SELECT intercept, weight_alder, weight_birch, n AS n_fit_rows, n_rows AS n_test_rows, mae_s,
    loop_mae_s, n_loops
FROM ({model_scores_sql("FROM ridge", "predictions")})"""

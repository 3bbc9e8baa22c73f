"""DuckDB reference queries for the `baseline` jobs."""

from stopwise.plans.common_sql import (
    BASELINE_LEVEL,
    BASELINE_MEANS,
    BASELINE_SECONDS,
    JOIN_BASELINE,
    SCORE_COLUMNS,
    WITH_CLEAN,
    model_scores_sql,
)

FIT_SEGMENT_HOUR_BASELINE = f"""{WITH_CLEAN}, {BASELINE_MEANS}
SELECT 'segment_hour' AS level, segment_id, hour, n_cell AS n_rows, cell_mean AS mean_sec FROM cells
UNION ALL SELECT 'segment', segment_id, -1, n_segment, segment_mean FROM segments
UNION ALL SELECT 'global', '', -1, n_network, network_mean FROM network WHERE n_network > 0"""

BASELINE_PREDICTIONS = f"""{WITH_CLEAN}, {BASELINE_MEANS}
SELECT row_id, no_do, split, y AS actual_sec, {BASELINE_SECONDS} AS pred_sec,
    {BASELINE_LEVEL} AS level
FROM clean {JOIN_BASELINE}"""

BASELINE_EVALUATION = f"""{WITH_CLEAN}, {BASELINE_MEANS}, predictions AS (
    SELECT 'baseline' AS model_name, no_do, y, {BASELINE_SECONDS} AS p
    FROM clean {JOIN_BASELINE} WHERE split = 'test' AND is_complete
)
SELECT {SCORE_COLUMNS} FROM ({model_scores_sql("SELECT 'baseline' AS model_name", "predictions")})"""

BASELINE_WEEKLY_BACKTEST = f"""{WITH_CLEAN}, cuts AS (
    SELECT unnest(['2026-02-08', '2026-02-15', '2026-02-22'])::DATE AS cut
), past AS (
    SELECT *, avg(y) OVER (PARTITION BY cut) AS g FROM cuts JOIN clean ON loop_start < cut
), predictions AS (
    SELECT cut AS model_name, no_do, y, coalesce(cell_mean, segment_mean, g) AS p
    FROM cuts JOIN clean ON is_complete AND loop_start >= cut AND loop_start < cut + 7
    LEFT JOIN (
        SELECT cut, segment_id, hour, (sum(y) + 20 * max(g)) / (count(*) + 20) AS cell_mean
        FROM past GROUP BY ALL
    ) USING (cut, segment_id, hour)
    LEFT JOIN (
        SELECT cut, segment_id, avg(y) AS segment_mean FROM past GROUP BY ALL
    ) USING (cut, segment_id)
    LEFT JOIN (SELECT cut, max(g) AS g FROM past GROUP BY cut) USING (cut)
)
SELECT model_name AS cut_date, (SELECT count(*) FROM past WHERE cut = model_name) AS n_train_rows,
    n_rows, mae_s, rmse_s, loop_mae_s, n_loops
FROM ({model_scores_sql("SELECT cut AS model_name FROM cuts", "predictions")})"""

PLANNED_LOOP_FORECAST = f"""{WITH_CLEAN}, {BASELINE_MEANS}, legs AS (
    SELECT *, {BASELINE_SECONDS} AS p, {BASELINE_LEVEL} AS level
    FROM (SELECT DISTINCT *, hour(planned_departure) AS hour FROM planned_legs) {JOIN_BASELINE}
)
SELECT no_do, min(planned_departure) AS planned_start, count(*) AS n_legs, sum(p) AS pred_total_sec,
    count(*) FILTER (level = 'segment') AS n_segment_fallbacks,
    count(*) FILTER (level = 'global') AS n_global_fallbacks
FROM legs GROUP BY no_do"""

PLANNED_ARRIVAL_ROLLFORWARD = f"""{WITH_CLEAN}, {BASELINE_MEANS}, legs AS (
    SELECT *, rank() OVER (PARTITION BY no_do ORDER BY stop_sequence, leg_id) AS step,
        epoch((min(planned_departure) OVER (PARTITION BY no_do))::TIME) AS start_sec
    FROM (SELECT DISTINCT * FROM planned_legs)
), driven AS (
    SELECT DISTINCT NULL::BIGINT AS leg_id, no_do, NULL::INT AS stop_sequence,
        NULL::DOUBLE AS depart_offset_sec, NULL::INT AS hour, NULL::DOUBLE AS pred_sec,
        0::DOUBLE AS arrive_offset_sec, 0::BIGINT AS step
    FROM legs
    UNION ALL
    SELECT leg_id, no_do, stop_sequence, elapsed, hour, {BASELINE_SECONDS},
        elapsed + {BASELINE_SECONDS}, step
    FROM (
        SELECT legs.*, arrive_offset_sec AS elapsed,
            ((floor((start_sec + elapsed) / 3600) % 24 + 24) % 24)::INT AS hour
        FROM driven JOIN legs ON legs.no_do = driven.no_do AND legs.step = driven.step + 1
    ) {JOIN_BASELINE}
)
SELECT * EXCLUDE (step) FROM driven WHERE step > 0"""

"""DuckDB reference queries for the jobs in `transforms` that have an exact SQL equivalent."""

from stopwise.plans.common_sql import pearson_sql
from stopwise.plans.features_sql import WITH_FEATURES
from stopwise.plans.traffic_sql import (
    CHRONIC_CTE,
    DELAYS_CTE,
    HEADWAYS_CTE,
    OFFPEAK_CTE,
)
from stopwise.settings import FEATURES

_SCALED_FEATURES = ", ".join(
    f"({name} - (SELECT avg({name}) FROM fitted))"
    f" / (SELECT if(count(DISTINCT {name}) > 1, stddev_pop({name}), 1) FROM fitted) AS {name}"
    for name in FEATURES
)

STANDARDIZED_FEATURES = f"""{WITH_FEATURES}, complete AS (
    FROM matrix WHERE is_gap_suspected = 0 AND loop_n_segments > 1
), fitted AS (
    FROM complete WHERE split = 'train'
)
SELECT row_id, no_do, split, {_SCALED_FEATURES} FROM complete"""

INTERACTION_FEATURES = f"""{WITH_FEATURES}
SELECT row_id, split, r * b AS rolling_x_baseline, r * d AS rolling_x_dwell, r * v AS rolling_x_bus,
    r * s AS rolling_x_sine, b * d AS baseline_x_dwell, b * v AS baseline_x_bus,
    b * s AS baseline_x_sine, d * v AS dwell_x_bus, d * s AS dwell_x_sine, v * s AS bus_x_sine
FROM (
    SELECT row_id, split, rolling_mean_segment_5 AS r, baseline_segment_hour AS b,
        time_since_prev_arrival_sec AS d, bus_encoded AS v, hour_sin AS s
    FROM matrix
)"""

FEATURE_TARGET_CORRELATION = f"""{WITH_FEATURES}
SELECT feature, count(x) AS n_pairs, {pearson_sql("x", "y")} AS correlation
FROM feature_names LEFT JOIN (FROM feature_values WHERE split = 'train') USING (feature)
GROUP BY feature"""

REDUNDANCY_SCREEN = f"""{WITH_FEATURES}, {OFFPEAK_CTE}, {HEADWAYS_CTE}, {DELAYS_CTE}, {CHRONIC_CTE}, named AS (
    SELECT ['congestion_idx', 'headway_loop_sec', 'prev_deviation_sec', 'chronic_index'] AS names
), candidates AS (
    SELECT row_id, unnest((SELECT names FROM named)) AS candidate,
        unnest([congestion_idx, headway_loop_sec, prev_deviation_sec, chronic_index]) AS c
    FROM train JOIN chronic USING (segment_id) JOIN offpeak USING (row_id)
        JOIN delays USING (row_id) LEFT JOIN headways USING (row_id)
), measured AS (
    SELECT candidate, feature, count(c + x) AS n_pairs, {pearson_sql("c", "x")} AS correlation
    FROM (SELECT feature, unnest((SELECT names FROM named)) AS candidate FROM feature_names)
        LEFT JOIN (FROM candidates JOIN feature_values USING (row_id)) USING (candidate, feature)
    GROUP BY candidate, feature
)
SELECT *, bool_or(coalesce(abs(correlation), 0) > 0.9) OVER (PARTITION BY candidate) AS is_rejected
FROM measured"""

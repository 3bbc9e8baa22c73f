"""DuckDB reference queries for the `deliveries` jobs, computed as a single full batch."""

from stopwise.plans.common_sql import WITH_CLEAN, NAN_TO_NULL, parse_time_sql

IS_CLEAN = """no_do IS NOT NULL AND segment_id IS NOT NULL AND stop_sequence IS NOT NULL
    AND departure_time IS NOT NULL AND traveling_time_sec <= 3600"""

WITH_FEED = f"""{WITH_CLEAN}, messages AS (
    SELECT DISTINCT * REPLACE ({NAN_TO_NULL}, {parse_time_sql("arrival_time")} AS arrival_time),
        {parse_time_sql("from_arrival_time_str")} AS departure_time
    FROM traversal_feed
), newest AS (
    FROM messages QUALIFY message_id = max(message_id) OVER (PARTITION BY row_id)
), merged AS (
    SELECT *, NULL::BIGINT AS message_id, 'kept' AS origin
    FROM parsed ANTI JOIN newest USING (row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at),
        if(row_id IN (SELECT row_id FROM traversals), 'updated', 'inserted') AS origin
    FROM newest
), merged_clean AS (
    SELECT *, traveling_time_sec AS y, hour(departure_time)::INT AS hour FROM merged
    WHERE {IS_CLEAN}
)"""

FEED_UPSERT = f"{WITH_FEED} SELECT * EXCLUDE (departure_time) FROM merged"

INCREMENTAL_BASELINE_REFRESH = f"""{WITH_FEED}
SELECT segment_id, hour, count(*) AS n_rows, (sum(y) + 20 * max(g)) / (count(*) + 20) AS mean_sec,
    max(s) AS segment_mean_sec, max(g) AS global_mean_sec
FROM (SELECT *, avg(y) OVER (PARTITION BY segment_id) AS s, avg(y) OVER () AS g FROM merged_clean)
GROUP BY segment_id, hour"""

DAILY_HISTORY_APPEND = f"""{WITH_FEED}
SELECT row_id, segment_id, departure_time,
    coalesce(avg(y) OVER same_cell, avg(y) OVER everything) AS baseline_segment_hour,
    coalesce(avg(y) OVER last_five, avg(y) OVER everything) AS rolling_mean_segment_5
FROM merged_clean
WINDOW everything AS (
    ORDER BY departure_time, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), same_cell AS (
    PARTITION BY segment_id, hour ORDER BY departure_time, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), last_five AS (
    PARTITION BY segment_id ORDER BY departure_time, row_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY departure_time >= '2026-03-01'"""

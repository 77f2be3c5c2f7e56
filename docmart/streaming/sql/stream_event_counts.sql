-- Distinct events in each of the four windows that hold them.
WITH distinct_events AS (
    SELECT DISTINCT event_id, "timestamp" AS moment, event_type
    FROM event_docs WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL
),
placed AS (
    SELECT event_type, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM distinct_events
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
FROM placed
GROUP BY window_start, event_type

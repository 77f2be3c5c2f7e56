-- The rows, time span and users of each day's sessions and events.
WITH latest_events AS (
    SELECT "timestamp" AS moment FROM event_docs
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
)
SELECT 'user_sessions' AS table_name, (start_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
    min(start_time) AS first_time, max(start_time) AS last_time, count(DISTINCT user_id) AS users
FROM stored_sessions GROUP BY 2
UNION ALL
SELECT 'event_logs', (moment AT TIME ZONE 'UTC')::DATE, count(*), min(moment), max(moment), NULL
FROM latest_events GROUP BY 2

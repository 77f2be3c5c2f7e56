-- For each day, the stored sessions whose gaps cleaning would fill.
SELECT (coalesce(start_time, end_time - INTERVAL 1 HOUR) AT TIME ZONE 'UTC')::DATE AS day, count(*) AS sessions,
    count(*) FILTER (start_time IS NULL AND end_time IS NOT NULL) AS start_time_filled,
    count(*) FILTER (pages_visited IS NULL) AS pages_visited_filled,
    count(*) FILTER (actions IS NULL) AS actions_filled
FROM stored_sessions
GROUP BY day

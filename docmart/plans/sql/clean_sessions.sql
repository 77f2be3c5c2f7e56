-- Stored sessions with a missing start set an hour before the end, and missing lists made empty.
SELECT * REPLACE (
    coalesce(start_time, end_time - INTERVAL 1 HOUR) AS start_time,
    coalesce(pages_visited, []) AS pages_visited,
    coalesce(actions, []) AS actions
)
FROM stored_sessions

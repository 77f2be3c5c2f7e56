-- The audit log with one more row for each cleaned table.
WITH sizes AS (
    SELECT 1 AS place, 'user_sessions' AS table_name, count(*) AS rows_left
    FROM stored_sessions s
    WHERE NOT EXISTS (
        FROM stored_sessions later WHERE later.session_id = s.session_id AND later.start_time > s.start_time
    )
    UNION ALL
    SELECT 2, 'user_recommendations', count(*)
    FROM stored_recommendations r
    WHERE NOT EXISTS (
        FROM stored_recommendations later WHERE later.user_id = r.user_id AND later.last_updated > r.last_updated
    )
)
SELECT * FROM stored_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM stored_log) + place, table_name, rows_left, 'CLEANED',
    TIMESTAMPTZ '2024-04-01 12:00:00+00'
FROM sizes

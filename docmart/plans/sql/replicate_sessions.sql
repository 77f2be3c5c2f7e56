-- Start and device come from a session's first version, the rest from its last.
WITH versions AS (
    SELECT * EXCLUDE (object_id, device),
        coalesce(device = 'mobile', false) AS device_mobile, coalesce(device = 'desktop', false) AS device_desktop,
        coalesce(device = 'tablet', false) AS device_tablet, coalesce(device = 'other', false) AS device_other
    FROM session_docs
    WHERE session_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_sessions
),
firsts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq NULLS FIRST) = 1),
lasts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC NULLS LAST) = 1),
loaded AS (
    SELECT session_id, l.user_id, f.start_time, l.end_time, l.pages_visited,
        f.device_mobile, f.device_desktop, f.device_tablet, f.device_other, l.actions
    FROM firsts f JOIN lasts l USING (session_id)
)
SELECT * FROM loaded

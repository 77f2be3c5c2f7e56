-- Each session's last document against its stored row, where the two differ.
WITH lasts AS (
    SELECT * FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1
),
compared AS (
    SELECT d.session_id, if(s.session_id IS NULL, 'insert', 'update') AS change_type,
        CASE WHEN s.session_id IS NOT NULL THEN concat_ws(',',
            CASE WHEN d.user_id IS DISTINCT FROM s.user_id THEN 'user_id' END,
            CASE WHEN d.end_time IS DISTINCT FROM s.end_time THEN 'end_time' END,
            CASE WHEN d.pages_visited IS DISTINCT FROM s.pages_visited THEN 'pages_visited' END,
            CASE WHEN d.actions IS DISTINCT FROM s.actions THEN 'actions' END
        ) END AS changed_columns,
        d.seq, s.user_id AS old_user_id, d.user_id AS new_user_id
    FROM lasts d LEFT JOIN stored_sessions s ON d.session_id = s.session_id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''

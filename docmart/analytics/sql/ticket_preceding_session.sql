-- Each ticket with the latest of all its user's sessions that began no later.
SELECT t.ticket_id, t.user_id, s.session_id,
    (epoch_us(t.created_at) - epoch_us(s.start_time)) / 1e6 AS seconds_since_start,
    t.created_at <= s.end_time AS during_session, s.pages_visited[-1] AS last_page
FROM stored_tickets t LEFT JOIN stored_sessions s ON s.user_id = t.user_id AND s.start_time <= t.created_at
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY s.start_time DESC, s.session_id) = 1

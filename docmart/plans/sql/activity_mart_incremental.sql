-- A full rebuild of the activity mart after a load, marking the users whose sessions changed.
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
),
changed AS (
    SELECT session_id, user_id, end_time, pages_visited, actions FROM loaded
    EXCEPT
    SELECT session_id, user_id, end_time, pages_visited, actions FROM stored_sessions
),
affected AS (
    SELECT user_id FROM changed
    UNION
    SELECT user_id FROM stored_sessions WHERE session_id IN (SELECT session_id FROM changed)
),
visits AS (SELECT user_id, unnest(pages_visited) AS page FROM loaded),
favourites AS (
    SELECT user_id, page FROM visits GROUP BY user_id, page
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, page NULLS LAST) = 1
),
totals AS (
    SELECT user_id, count(*) AS session_count,
        sum(epoch_us(end_time) - epoch_us(start_time)) AS micros,
        sum(len(pages_visited)) AS pages,
        nullif(count(*) FILTER (len(pages_visited) > 0), 0) AS lists,
        sum(nullif(len(actions), 0))::BIGINT AS total_actions,
        CASE WHEN device_mobile THEN 'mobile' WHEN device_desktop THEN 'desktop' WHEN device_tablet THEN 'tablet'
            ELSE 'other' END AS primary_device
    FROM loaded
    GROUP BY user_id, device_mobile, device_desktop, device_tablet, device_other
)
SELECT t.user_id, session_count,
    (sign(micros) * ((abs(micros) + 30000000) // 60000000))::BIGINT AS total_session_time,
    (((200 * pages + lists) // (2 * lists))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_pages_visited,
    total_actions, f.page AS most_visited_page, primary_device,
    EXISTS (FROM affected a WHERE a.user_id IS NOT DISTINCT FROM t.user_id) AS refreshed
FROM totals t LEFT JOIN favourites f ON t.user_id = f.user_id

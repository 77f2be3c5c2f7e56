-- Sessions and distinct users for each day and for the week that ends on it.
WITH firsts AS (SELECT * FROM session_docs QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM session_docs QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1),
dated AS (
    SELECT l.user_id, (coalesce(f.start_time, l.end_time - INTERVAL 1 HOUR) AT TIME ZONE 'UTC')::DATE AS day
    FROM firsts f JOIN lasts l USING (session_id)
),
marked AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM dated WHERE day IS NOT NULL)
SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (day = first_day) AS new_users,
    (SELECT count(DISTINCT user_id) FROM dated WHERE dated.day BETWEEN marked.day - 6 AND marked.day) AS users_7d
FROM marked
GROUP BY day

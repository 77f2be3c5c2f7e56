-- Each user's smallest reachable user, passed along shared sessions until nothing improves.
WITH RECURSIVE owners AS (SELECT DISTINCT session_id, user_id FROM session_docs WHERE user_id IS NOT NULL),
hubs AS (SELECT user_id, min(user_id) OVER (PARTITION BY session_id) AS hub FROM owners WHERE session_id IS NOT NULL),
links (one, other) AS (SELECT user_id, hub FROM hubs UNION SELECT hub, user_id FROM hubs),
smallest (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM owners
    UNION ALL
    SELECT links.other, min(news.group_id)
    FROM smallest news
    JOIN links ON links.one = news.user_id
    JOIN recurring.smallest known ON known.user_id = links.other
    WHERE news.group_id < known.group_id
    GROUP BY links.other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest

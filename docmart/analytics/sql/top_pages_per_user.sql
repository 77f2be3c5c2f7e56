-- Each user's three most visited pages.
WITH visited AS (SELECT user_id, unnest(pages_visited) AS page FROM stored_sessions WHERE user_id IS NOT NULL)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, page NULLS LAST))::INTEGER AS page_rank,
    page, count(*) AS visits
FROM visited
GROUP BY user_id, page
QUALIFY page_rank <= 3

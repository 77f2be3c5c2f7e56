-- Moves from each page to the next, or out of the shop.
WITH paths AS (
    SELECT session_id, list_filter(pages_visited, lambda page: page IS NOT NULL) AS pages
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1
),
places AS (SELECT session_id, pages, generate_subscripts(pages, 1) AS place FROM paths),
steps AS (SELECT session_id, pages[place] AS from_page, pages[place + 1] AS to_page FROM places)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS "share"
FROM steps
GROUP BY from_page, to_page

-- Recommendations that their user viewed in a session begun since.
WITH offers AS (
    SELECT user_id, last_updated, unnest(list_distinct(recommended_products)) AS product_id
    FROM stored_recommendations WHERE last_updated IS NOT NULL
),
visits AS (SELECT user_id, start_time, unnest(pages_visited) AS page FROM stored_sessions),
viewings AS (
    SELECT user_id, start_time, 'prod_' || page[11:] AS product_id
    FROM visits WHERE regexp_full_match(page, '/products/[0-9]+')
),
checked AS (
    SELECT product_id, EXISTS (
        FROM viewings v WHERE v.user_id = o.user_id AND v.product_id = o.product_id AND v.start_time >= o.last_updated
    ) AS hit
    FROM offers o
)
SELECT product_id, count(*) AS recommended_to, count(*) FILTER (hit) AS viewed_by,
    viewed_by / recommended_to AS hit_rate
FROM checked
GROUP BY product_id

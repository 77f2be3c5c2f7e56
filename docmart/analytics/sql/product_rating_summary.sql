-- Reviews of each product, and the stars of the approved ones.
WITH firsts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1),
reviews AS (
    SELECT f.product_id, l.moderation_status = 'approved' AS is_approved,
        try_cast(regexp_extract(f.rating, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) AS number
    FROM firsts f JOIN lasts l USING (review_id)
),
rated AS (SELECT *, CASE WHEN is_approved AND number BETWEEN 1 AND 5 THEN number END AS stars FROM reviews)
SELECT product_id, count(*) AS reviews, count(*) FILTER (is_approved) AS approved,
    count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
    count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
    count(*) FILTER (stars = 5) AS stars_5,
    (((200 * sum(stars) + count(stars)) // (2 * nullif(count(stars), 0)))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_rating
FROM rated
WHERE product_id IS NOT NULL
GROUP BY product_id

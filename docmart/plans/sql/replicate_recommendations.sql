-- Each user's last list to arrive; the stored one if there is no other.
WITH versions AS (SELECT * FROM recommendation_docs UNION ALL BY NAME SELECT * FROM stored_recommendations)
SELECT user_id, recommended_products, last_updated
FROM versions
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC NULLS LAST) = 1

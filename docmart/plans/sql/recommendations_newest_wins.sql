-- Each user's most recently updated list; among equals, the last to arrive.
WITH versions AS (SELECT * FROM recommendation_docs UNION ALL BY NAME SELECT * FROM stored_recommendations)
SELECT user_id, recommended_products, last_updated, seq AS winning_seq,
    seq IS DISTINCT FROM max(seq) OVER (PARTITION BY user_id) AS stale_last_arrival
FROM versions
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC NULLS LAST, seq DESC NULLS LAST) = 1

-- The reviews that wait for a moderator once every document has arrived.
WITH firsts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1)
SELECT f.product_id, count(*) FILTER (l.moderation_status = 'pending') AS pending,
    count(*) FILTER (l.moderation_status = 'flagged') AS flagged, min(f.submitted_at) AS oldest_waiting
FROM firsts f JOIN lasts l USING (review_id)
WHERE l.moderation_status IN ('pending', 'flagged')
GROUP BY f.product_id

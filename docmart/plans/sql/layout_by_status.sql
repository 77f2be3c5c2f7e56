-- The size and oldest time of each status's tickets and reviews.
WITH firsts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1)
SELECT 'support_tickets' AS table_name, status, count(*) AS row_count, min(created_at) AS oldest
FROM stored_tickets GROUP BY status
UNION ALL
SELECT 'moderation_queue', l.moderation_status, count(*), min(f.submitted_at)
FROM firsts f JOIN lasts l USING (review_id) GROUP BY l.moderation_status

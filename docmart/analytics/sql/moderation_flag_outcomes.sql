-- The present status of the reviews under each flag.
WITH lasts AS (
    SELECT review_id, moderation_status AS status, list_distinct(flags) AS flags
    FROM review_docs
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1
),
turned AS (
    SELECT review_id FROM review_docs WHERE moderation_status = 'approved'
    INTERSECT
    SELECT review_id FROM review_docs WHERE moderation_status = 'rejected'
),
flagged AS (
    SELECT status, review_id IN (FROM turned) AS was_turned, unnest(if(len(flags) > 0, flags, [NULL])) AS flag
    FROM lasts
)
SELECT flag, count(*) AS reviews, count(*) FILTER (status IN ('pending', 'flagged')) AS waiting,
    count(*) FILTER (status = 'approved') AS approved, count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (was_turned) AS reversed, rejected / nullif(approved + rejected, 0) AS rejection_rate
FROM flagged
GROUP BY flag

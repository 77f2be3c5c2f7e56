-- Tickets opened and finished on each day, and the running difference.
WITH changes AS (
    SELECT issue_type, (created_at AT TIME ZONE 'UTC')::DATE AS day, 1 AS opens, 0 AS finishes
    FROM stored_tickets WHERE created_at IS NOT NULL
    UNION ALL
    SELECT issue_type, (greatest(created_at, updated_at) AT TIME ZONE 'UTC')::DATE, 0, 1
    FROM stored_tickets WHERE created_at IS NOT NULL AND status IN ('closed', 'resolved')
)
SELECT issue_type, day, sum(opens)::BIGINT AS opened, sum(finishes)::BIGINT AS finished,
    (sum(sum(opens - finishes)) OVER (PARTITION BY issue_type ORDER BY day))::BIGINT AS backlog
FROM changes
GROUP BY issue_type, day

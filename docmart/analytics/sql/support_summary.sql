-- Ticket counts and handling hours at three levels, from each group's sorted list of hundredths.
WITH timed AS (SELECT issue_type, status, epoch_us(updated_at) - epoch_us(created_at) AS micros FROM stored_tickets),
rounded AS (
    SELECT *, status IN ('open', 'pending') AS is_open,
        sign(micros) * ((abs(micros) + 18000000) // 36000000) AS hundredths
    FROM timed
),
grouped AS (
    SELECT CASE grouping(issue_type, status) WHEN 0 THEN 'status' WHEN 1 THEN 'issue' ELSE 'all' END AS level,
        issue_type, status, count(*) AS tickets, count(*) FILTER (is_open) AS open_tickets,
        sum(hundredths) AS summed, nullif(count(hundredths), 0) AS n,
        list(hundredths ORDER BY hundredths NULLS LAST) AS sorted
    FROM rounded
    GROUP BY ROLLUP (issue_type, status)
    HAVING count(*) > 0
)
SELECT level, issue_type, status, tickets, open_tickets,
    ((sign(summed) * ((2 * abs(summed) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_hours,
    (sorted[(n + 1) // 2] * 0.01)::DECIMAL(10, 2) AS median_hours,
    (sorted[(9 * n + 9) // 10] * 0.01)::DECIMAL(10, 2) AS p90_hours
FROM grouped

-- The support mart once every ticket document has arrived.
WITH versions AS (SELECT * FROM ticket_docs UNION ALL BY NAME SELECT * FROM stored_tickets),
firsts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq NULLS FIRST) = 1),
lasts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq DESC NULLS LAST) = 1),
loaded AS (
    SELECT ticket_id, f.user_id, l.status, f.issue_type, l.messages, f.created_at, l.updated_at
    FROM firsts f JOIN lasts l USING (ticket_id)
),
timed AS (SELECT *, epoch_us(updated_at) - epoch_us(created_at) AS micros FROM loaded)
SELECT ticket_id, user_id, issue_type, status,
    (sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01)::DECIMAL(10, 2) AS resolution_time_hours,
    status IN ('open', 'pending') AS is_open,
    ((epoch_us(TIMESTAMP '2024-04-01 12:00:00') - epoch_us(created_at)) // 86400000000)::INTEGER AS days_created
FROM timed

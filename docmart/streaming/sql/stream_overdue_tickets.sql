-- The open tickets that are overdue by the clock of the latest update.
WITH firsts AS (SELECT * FROM ticket_docs QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM ticket_docs QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq DESC) = 1)
SELECT ticket_id, f.issue_type, l.status, l.updated_at + INTERVAL 48 HOUR AS due_at
FROM firsts f JOIN lasts l USING (ticket_id)
WHERE l.status IN ('open', 'pending') AND due_at < (SELECT max(updated_at) FROM ticket_docs WHERE ticket_id IS NOT NULL)

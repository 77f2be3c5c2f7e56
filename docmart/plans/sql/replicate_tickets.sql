-- Owner, issue and creation time come from a ticket's first version, the rest from its last.
WITH versions AS (SELECT * FROM ticket_docs UNION ALL BY NAME SELECT * FROM stored_tickets),
firsts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq NULLS FIRST) = 1),
lasts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq DESC NULLS LAST) = 1),
loaded AS (
    SELECT ticket_id, f.user_id, l.status, f.issue_type, l.messages, f.created_at, l.updated_at
    FROM firsts f JOIN lasts l USING (ticket_id)
)
SELECT * FROM loaded

-- Runs of equal status in each ticket's documents.
WITH versions AS (SELECT DISTINCT ticket_id, seq, status, updated_at FROM ticket_docs WHERE ticket_id IS NOT NULL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY seq)
        - row_number() OVER (PARTITION BY ticket_id, status ORDER BY seq) AS run
    FROM versions
),
stretches AS (
    SELECT ticket_id, status, count(*) AS documents, min(seq) AS from_seq, first(updated_at ORDER BY seq) AS valid_from
    FROM runs GROUP BY ticket_id, status, run
)
SELECT ticket_id, (row_number() OVER in_order)::INTEGER AS stretch_no, status, documents, from_seq, valid_from,
    lead(valid_from) OVER in_order AS valid_to, lead(from_seq) OVER in_order IS NULL AS is_current
FROM stretches
WINDOW in_order AS (PARTITION BY ticket_id ORDER BY from_seq)

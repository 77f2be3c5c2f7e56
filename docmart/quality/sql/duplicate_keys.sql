-- The keys of more than one row in each collection.
WITH keyed AS (
    SELECT 'session_docs' AS source_table, session_id AS doc_key, seq FROM session_docs
    UNION ALL SELECT 'event_docs', event_id, seq FROM event_docs
    UNION ALL SELECT 'ticket_docs', ticket_id, seq FROM ticket_docs
    UNION ALL SELECT 'recommendation_docs', user_id, seq FROM recommendation_docs
    UNION ALL SELECT 'review_docs', review_id, seq FROM review_docs
)
SELECT source_table, doc_key, count(*) AS row_count, count(DISTINCT seq) AS documents,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM keyed
WHERE doc_key IS NOT NULL
GROUP BY source_table, doc_key
HAVING count(*) > 1

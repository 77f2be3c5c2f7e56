-- The later documents that differ from a key's first one in a column that loads keep.
WITH cells (source_table, doc_key, seq, column_name, content) AS (
    SELECT 'session_docs', session_id, seq, 'start_time', epoch_us(start_time)::VARCHAR FROM session_docs
    UNION SELECT 'session_docs', session_id, seq, 'device', device FROM session_docs
    UNION SELECT 'event_docs', event_id, seq, 'event_type', event_type FROM event_docs
    UNION SELECT 'ticket_docs', ticket_id, seq, 'user_id', user_id FROM ticket_docs
    UNION SELECT 'ticket_docs', ticket_id, seq, 'issue_type', issue_type FROM ticket_docs
    UNION SELECT 'ticket_docs', ticket_id, seq, 'created_at', epoch_us(created_at)::VARCHAR FROM ticket_docs
    UNION SELECT 'review_docs', review_id, seq, 'user_id', user_id FROM review_docs
    UNION SELECT 'review_docs', review_id, seq, 'product_id', product_id FROM review_docs
    UNION SELECT 'review_docs', review_id, seq, 'review_text', review_text FROM review_docs
    UNION SELECT 'review_docs', review_id, seq, 'rating', rating FROM review_docs
    UNION SELECT 'review_docs', review_id, seq, 'submitted_at', epoch_us(submitted_at)::VARCHAR FROM review_docs
),
compared AS (
    SELECT *,
        first_value(content) OVER (PARTITION BY source_table, doc_key, column_name ORDER BY seq) AS first_content,
        max(seq) OVER (PARTITION BY source_table, doc_key) AS last_seq
    FROM cells
    WHERE doc_key IS NOT NULL
)
SELECT source_table, doc_key, column_name, count(*) AS ignored_documents, max(seq) AS last_ignored_seq,
    max(seq) = max(last_seq) AS still_differs
FROM compared
WHERE content IS DISTINCT FROM first_content
GROUP BY source_table, doc_key, column_name

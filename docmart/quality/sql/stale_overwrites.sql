-- The keys whose last document to arrive is older than the stored row or than a document that came before it.
WITH versions (source_table, doc_key, seq, moment) AS (
    SELECT 'session_docs', session_id, seq, end_time FROM session_docs
    UNION SELECT 'session_docs', session_id, NULL, end_time FROM stored_sessions
    UNION SELECT 'ticket_docs', ticket_id, seq, updated_at FROM ticket_docs
    UNION SELECT 'ticket_docs', ticket_id, NULL, updated_at FROM stored_tickets
    UNION SELECT 'recommendation_docs', user_id, seq, last_updated FROM recommendation_docs
    UNION SELECT 'recommendation_docs', user_id, NULL, last_updated FROM stored_recommendations
)
SELECT source_table, doc_key, seq AS last_seq, moment AS loaded_time, max(moment) OVER same_key AS newest_time
FROM versions
WHERE doc_key IS NOT NULL
WINDOW same_key AS (PARTITION BY source_table, doc_key)
QUALIFY seq = max(seq) OVER same_key AND loaded_time IS DISTINCT FROM newest_time

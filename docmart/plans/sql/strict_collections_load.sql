-- For each table, the rows that a strict load leaves and the documents that each rule refuses first.
WITH checked (table_name, doc_key, seq, broken_rule) AS (
    SELECT 'user_sessions', session_id, seq, CASE
        WHEN session_id IS NULL THEN 'null_key:session_id'
        WHEN user_id IS NULL THEN 'required:user_id'
        WHEN start_time IS NULL THEN 'required:start_time'
        WHEN end_time IS NULL THEN 'required:end_time'
        WHEN length(session_id) > 50 THEN 'too_long:session_id'
        WHEN length(user_id) > 50 THEN 'too_long:user_id' END
    FROM session_docs
    UNION ALL
    SELECT 'event_logs', event_id, seq, CASE
        WHEN event_id IS NULL THEN 'null_key:event_id'
        WHEN "timestamp" IS NULL THEN 'required:timestamp'
        WHEN event_type IS NULL THEN 'required:event_type'
        WHEN length(event_id) > 50 THEN 'too_long:event_id'
        WHEN length(event_type) > 50 THEN 'too_long:event_type' END
    FROM event_docs
    UNION ALL
    SELECT 'support_tickets', ticket_id, seq, CASE
        WHEN ticket_id IS NULL THEN 'null_key:ticket_id'
        WHEN user_id IS NULL THEN 'required:user_id'
        WHEN status IS NULL THEN 'required:status'
        WHEN issue_type IS NULL THEN 'required:issue_type'
        WHEN created_at IS NULL THEN 'required:created_at'
        WHEN updated_at IS NULL THEN 'required:updated_at'
        WHEN length(ticket_id) > 50 THEN 'too_long:ticket_id'
        WHEN length(user_id) > 50 THEN 'too_long:user_id'
        WHEN length(status) > 50 THEN 'too_long:status'
        WHEN length(issue_type) > 50 THEN 'too_long:issue_type' END
    FROM ticket_docs
    UNION ALL
    SELECT 'user_recommendations', user_id, seq, CASE
        WHEN user_id IS NULL THEN 'null_key:user_id'
        WHEN last_updated IS NULL THEN 'required:last_updated'
        WHEN length(user_id) > 50 THEN 'too_long:user_id' END
    FROM recommendation_docs
    UNION ALL
    SELECT 'moderation_queue', review_id, seq, CASE
        WHEN review_id IS NULL THEN 'null_key:review_id'
        WHEN user_id IS NULL THEN 'required:user_id'
        WHEN product_id IS NULL THEN 'required:product_id'
        WHEN moderation_status IS NULL THEN 'required:moderation_status'
        WHEN submitted_at IS NULL THEN 'required:submitted_at'
        WHEN length(review_id) > 50 THEN 'too_long:review_id'
        WHEN length(user_id) > 50 THEN 'too_long:user_id'
        WHEN length(product_id) > 50 THEN 'too_long:product_id'
        WHEN length(moderation_status) > 50 THEN 'too_long:moderation_status' END
    FROM review_docs
)
SELECT table_name, coalesce(broken_rule, 'loaded') AS outcome,
    if(broken_rule IS NULL, count(DISTINCT doc_key), count(DISTINCT seq)) AS row_count
FROM checked
GROUP BY table_name, broken_rule

-- The documents that break each key, required-column and length rule.
WITH columns_checked (source_table, column_name, null_rule, rows_checked, filled, too_long) AS (
    SELECT 'session_docs', 'session_id', 'null_key', count(*), count(session_id),
        count(*) FILTER (length(session_id) > 50) FROM session_docs
    UNION ALL
    SELECT 'session_docs', 'user_id', 'required', count(*), count(user_id),
        count(*) FILTER (length(user_id) > 50) FROM session_docs
    UNION ALL
    SELECT 'session_docs', 'start_time', 'required', count(*), count(start_time), NULL FROM session_docs
    UNION ALL
    SELECT 'session_docs', 'end_time', 'required', count(*), count(end_time), NULL FROM session_docs
    UNION ALL
    SELECT 'event_docs', 'event_id', 'null_key', count(*), count(event_id),
        count(*) FILTER (length(event_id) > 50) FROM event_docs
    UNION ALL
    SELECT 'event_docs', 'event_type', 'required', count(*), count(event_type),
        count(*) FILTER (length(event_type) > 50) FROM event_docs
    UNION ALL
    SELECT 'event_docs', 'timestamp', 'required', count(*), count("timestamp"), NULL FROM event_docs
    UNION ALL
    SELECT 'ticket_docs', 'ticket_id', 'null_key', count(*), count(ticket_id),
        count(*) FILTER (length(ticket_id) > 50) FROM ticket_docs
    UNION ALL
    SELECT 'ticket_docs', 'user_id', 'required', count(*), count(user_id),
        count(*) FILTER (length(user_id) > 50) FROM ticket_docs
    UNION ALL
    SELECT 'ticket_docs', 'status', 'required', count(*), count(status),
        count(*) FILTER (length(status) > 50) FROM ticket_docs
    UNION ALL
    SELECT 'ticket_docs', 'issue_type', 'required', count(*), count(issue_type),
        count(*) FILTER (length(issue_type) > 50) FROM ticket_docs
    UNION ALL
    SELECT 'ticket_docs', 'created_at', 'required', count(*), count(created_at), NULL FROM ticket_docs
    UNION ALL
    SELECT 'ticket_docs', 'updated_at', 'required', count(*), count(updated_at), NULL FROM ticket_docs
    UNION ALL
    SELECT 'recommendation_docs', 'user_id', 'null_key', count(*), count(user_id),
        count(*) FILTER (length(user_id) > 50) FROM recommendation_docs
    UNION ALL
    SELECT 'recommendation_docs', 'last_updated', 'required', count(*), count(last_updated),
        NULL FROM recommendation_docs
    UNION ALL
    SELECT 'review_docs', 'review_id', 'null_key', count(*), count(review_id),
        count(*) FILTER (length(review_id) > 50) FROM review_docs
    UNION ALL
    SELECT 'review_docs', 'user_id', 'required', count(*), count(user_id),
        count(*) FILTER (length(user_id) > 50) FROM review_docs
    UNION ALL
    SELECT 'review_docs', 'product_id', 'required', count(*), count(product_id),
        count(*) FILTER (length(product_id) > 50) FROM review_docs
    UNION ALL
    SELECT 'review_docs', 'moderation_status', 'required', count(*), count(moderation_status),
        count(*) FILTER (length(moderation_status) > 50) FROM review_docs
    UNION ALL
    SELECT 'review_docs', 'submitted_at', 'required', count(*), count(submitted_at), NULL FROM review_docs
)
SELECT source_table, column_name, null_rule AS rule, rows_checked - filled AS violations, rows_checked
FROM columns_checked
UNION ALL
SELECT source_table, column_name, 'too_long', too_long, rows_checked FROM columns_checked WHERE too_long IS NOT NULL

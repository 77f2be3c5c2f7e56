-- What a load of all five collections reads, rejects, inserts and matches.
WITH source_keys (name, doc_key) AS (
    SELECT 'user_sessions', session_id FROM session_docs
    UNION ALL SELECT 'event_logs', event_id FROM event_docs
    UNION ALL SELECT 'support_tickets', ticket_id FROM ticket_docs
    UNION ALL SELECT 'user_recommendations', user_id FROM recommendation_docs
    UNION ALL SELECT 'moderation_queue', review_id FROM review_docs
),
target_keys (name, doc_key) AS (
    SELECT 'user_sessions', session_id FROM stored_sessions
    UNION ALL SELECT 'support_tickets', ticket_id FROM stored_tickets
    UNION ALL SELECT 'user_recommendations', user_id FROM stored_recommendations
),
new_keys AS (FROM source_keys EXCEPT FROM target_keys),
known_keys AS (FROM source_keys INTERSECT FROM target_keys),
all_keys AS (FROM source_keys UNION FROM target_keys)
SELECT table_name,
    (SELECT count(*) FROM source_keys WHERE name = table_name) AS source_rows,
    (SELECT count(*) FROM source_keys WHERE name = table_name AND doc_key IS NULL) AS rejected,
    (SELECT count(*) FROM target_keys WHERE name = table_name) AS rows_before,
    (SELECT count(doc_key) FROM new_keys WHERE name = table_name) AS inserted,
    (SELECT count(doc_key) FROM known_keys WHERE name = table_name) AS "matched",
    (SELECT count(doc_key) FROM all_keys WHERE name = table_name) AS rows_after
FROM (VALUES ('user_sessions'), ('event_logs'), ('support_tickets'), ('user_recommendations'), ('moderation_queue'))
    loaded (table_name)

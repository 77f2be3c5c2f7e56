-- Rows and keys of each collection against those of its stored table.
WITH source_keys (name, doc_key) AS (
    SELECT 'user_sessions', session_id FROM session_docs
    UNION ALL SELECT 'support_tickets', ticket_id FROM ticket_docs
    UNION ALL SELECT 'user_recommendations', user_id FROM recommendation_docs
),
target_keys (name, doc_key) AS (
    SELECT 'user_sessions', session_id FROM stored_sessions
    UNION ALL SELECT 'support_tickets', ticket_id FROM stored_tickets
    UNION ALL SELECT 'user_recommendations', user_id FROM stored_recommendations
),
unloaded AS (FROM source_keys EXCEPT FROM target_keys),
dropped AS (FROM target_keys EXCEPT FROM source_keys)
SELECT table_name,
    (SELECT count(*) FROM source_keys WHERE name = table_name) AS source_rows,
    (SELECT count(*) FROM source_keys WHERE name = table_name AND doc_key IS NULL) AS null_key_rows,
    (SELECT count(DISTINCT doc_key) FROM source_keys WHERE name = table_name) AS source_keys,
    (SELECT count(*) FROM target_keys WHERE name = table_name) AS target_rows,
    (SELECT count(doc_key) FROM unloaded WHERE name = table_name) AS only_in_source,
    (SELECT count(doc_key) FROM dropped WHERE name = table_name) AS only_in_target
FROM (VALUES ('user_sessions'), ('support_tickets'), ('user_recommendations')) compared (table_name)

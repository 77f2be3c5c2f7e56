-- How long after its own time each document reached the source, whose object ids begin with the second of arrival.
WITH documents (source_table, seq, object_id, moment) AS (
    SELECT 'session_docs', seq, object_id, end_time FROM session_docs
    UNION SELECT 'event_docs', seq, object_id, "timestamp" FROM event_docs
    UNION SELECT 'ticket_docs', seq, object_id, updated_at FROM ticket_docs
    UNION SELECT 'recommendation_docs', seq, object_id, last_updated FROM recommendation_docs
    UNION SELECT 'review_docs', seq, object_id, submitted_at FROM review_docs
), arrived AS (
    SELECT *, CASE WHEN regexp_full_match(object_id, '[0-9a-fA-F]{24}') THEN ('0x' || object_id[:8])::BIGINT END AS arrival
    FROM documents
), lagged AS (
    SELECT source_table, DATE '1970-01-01' + (arrival // 86400)::INTEGER AS day,
           arrival - floor(epoch_us(moment) / 1e6)::BIGINT AS lag
    FROM arrived
)
SELECT source_table, day,
       count(*) AS documents,
       count(lag) AS timed,
       count(*) FILTER (lag > 3600) AS over_hour,
       count(*) FILTER (lag > 86400) AS over_day,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_seconds,
       list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_seconds,
       max(lag) AS max_seconds
FROM lagged
GROUP BY source_table, day

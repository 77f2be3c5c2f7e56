-- The first question of each thread and the first answer after it.
WITH messages AS (
    SELECT ticket_id, generate_subscripts(messages, 1) AS place, unnest(messages) AS entry FROM stored_tickets
),
timed AS (
    SELECT ticket_id, place, entry.sender,
        CASE WHEN regexp_full_match(entry."timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(entry."timestamp" AS TIMESTAMP) AT TIME ZONE 'UTC' END AS sent_at
    FROM messages
),
questions AS (
    SELECT * FROM timed WHERE sender = 'user' QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY place) = 1
),
answers AS (
    SELECT m.* FROM timed m JOIN questions q ON m.ticket_id = q.ticket_id AND m.place > q.place
    WHERE m.sender = 'support'
    QUALIFY row_number() OVER (PARTITION BY m.ticket_id ORDER BY m.place) = 1
),
threads AS (
    SELECT ticket_id, count(*) FILTER (sender = 'support') AS from_support,
        max(place) FILTER (sender = 'user') > coalesce(max(place) FILTER (sender = 'support'), 0) AS awaiting
    FROM timed GROUP BY ticket_id
)
SELECT ticket_id, coalesce(len(t.messages), 0)::INTEGER AS message_count,
    coalesce(from_support, 0)::INTEGER AS support_messages, q.sent_at AS asked_at, a.sent_at AS answered_at,
    (epoch_us(a.sent_at) - epoch_us(q.sent_at)) / 1e6 AS first_response_seconds,
    coalesce(awaiting, false) AS awaiting_reply
FROM stored_tickets t
LEFT JOIN threads USING (ticket_id) LEFT JOIN questions q USING (ticket_id) LEFT JOIN answers a USING (ticket_id)

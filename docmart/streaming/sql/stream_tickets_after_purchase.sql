-- Every ticket document against every purchase session of its user that began up to an hour before.
SELECT t.ticket_id, count(DISTINCT s.session_id) AS sessions, max(s.start_time) AS latest_start
FROM ticket_docs t
JOIN session_docs s ON s.user_id = t.user_id AND t.created_at BETWEEN s.start_time AND s.start_time + INTERVAL 1 HOUR
WHERE t.ticket_id IS NOT NULL AND s.session_id IS NOT NULL AND list_contains(s.actions, 'purchase')
GROUP BY t.ticket_id

-- The documents that no document of the same session supersedes with a later start.
SELECT * FROM session_docs s
WHERE NOT EXISTS (FROM session_docs later WHERE later.session_id = s.session_id AND later.start_time > s.start_time)

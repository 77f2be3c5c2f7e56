WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS is_common FROM keyed GROUP BY line_key
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_common), '')) AS kept_sha256
FROM keyed JOIN judged USING (line_key)
GROUP BY doc_id

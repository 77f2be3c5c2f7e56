WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text)) AS position
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations)
), histories AS (
    SELECT conv_id, string_agg(md5(role) || md5(text), '' ORDER BY position) AS history FROM turns GROUP BY conv_id
), kept AS (
    SELECT min(conv_id) AS kept_id, count(*) AS n_copies
    FROM histories own
    WHERE NOT EXISTS (
        SELECT 1 FROM histories other
        WHERE other.history[:64] = own.history[:64] AND other.history <> own.history
          AND starts_with(other.history, own.history))
    GROUP BY history
), pieces AS (
    SELECT conv_id, position, role, n_copies, (position - 1) // 1024 AS part,
           '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) AS head,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns JOIN kept ON conv_id IS NOT DISTINCT FROM kept_id
), placed AS (
    SELECT *, (sum(length(head || body) + 1) OVER (PARTITION BY conv_id, part ORDER BY position) - 1)::BIGINT AS stop
    FROM pieces
)
SELECT conv_id, part,
       count(*) OVER (PARTITION BY conv_id) AS n_parts,
       count(*) AS n_turns,
       max(n_copies) AS n_copies,
       string_agg(head || body || chr(10), '' ORDER BY position) AS text,
       coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY position) FILTER (role = 'assistant'), [])
           AS trained_spans
FROM placed
GROUP BY conv_id, part

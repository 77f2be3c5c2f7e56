WITH texts AS (
    SELECT row_number() OVER () AS text_no, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark)
), words AS (
    SELECT text_no, is_item, doc_id, item_id, len(parts) AS n_words,
           unnest(parts) AS word, generate_subscripts(parts, 1) AS position
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT item_id, word, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT runs.doc_id, windows.item_id, unnest(range(position, position + len(windows.run))) AS place
    FROM runs JOIN windows ON runs.word = windows.word AND runs.run[:len(windows.run)] = windows.run
    WHERE NOT is_item
)
SELECT doc_id,
       n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(parts) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

-- Status and flags come from a review's last document, the rest from its first.
WITH firsts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1)
SELECT review_id, f.user_id, f.product_id, nullif(f.review_text, '') AS review_text,
    coalesce(try_cast(regexp_extract(f.rating, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER), 0)
        AS rating,
    l.moderation_status, l.flags, f.submitted_at
FROM firsts f JOIN lasts l USING (review_id)

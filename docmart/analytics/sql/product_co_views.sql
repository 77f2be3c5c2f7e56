-- The five products that share the most sessions with each product.
WITH paths AS (
    SELECT session_id, list_filter(pages_visited, lambda page: page IS NOT NULL) AS pages
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1
),
visits AS (SELECT session_id, unnest(pages) AS page FROM paths),
viewings AS (
    SELECT DISTINCT session_id, 'prod_' || page[11:] AS product_id
    FROM visits WHERE regexp_full_match(page, '/products/[0-9]+')
)
SELECT one.product_id,
    (row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))::INTEGER AS partner_rank,
    other.product_id AS partner_id, count(*) AS sessions
FROM viewings one JOIN viewings other ON one.session_id = other.session_id AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id
QUALIFY partner_rank <= 5

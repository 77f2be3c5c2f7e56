-- One row for each user of any table.
WITH labelled AS (
    SELECT *,
        CASE WHEN device_mobile THEN 'mobile' WHEN device_desktop THEN 'desktop' WHEN device_tablet THEN 'tablet'
            ELSE 'other' END AS device
    FROM stored_sessions
),
by_session AS (
    SELECT user_id, count(*) AS sessions, count(*) FILTER (list_contains(actions, 'purchase')) AS purchases,
        max(start_time) AS last_start
    FROM stored_sessions GROUP BY user_id
),
by_device AS (
    SELECT user_id, device FROM labelled GROUP BY user_id, device
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) = 1
),
by_ticket AS (
    SELECT user_id, count(*) AS tickets, count(*) FILTER (status IN ('open', 'pending')) AS still_open
    FROM stored_tickets GROUP BY user_id
),
authors AS (
    SELECT user_id FROM review_docs WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1
),
by_review AS (SELECT user_id, count(*) AS reviews FROM authors GROUP BY user_id)
SELECT user_id, coalesce(sessions, 0) AS sessions, coalesce(purchases, 0) AS purchase_sessions, last_start,
    device AS main_device, coalesce(tickets, 0) AS tickets, coalesce(still_open, 0) AS open_tickets,
    coalesce(reviews, 0) AS reviews, coalesce(len(recommended_products), 0)::INTEGER AS recommended
FROM by_session
FULL JOIN by_device USING (user_id) FULL JOIN by_ticket USING (user_id) FULL JOIN by_review USING (user_id)
FULL JOIN stored_recommendations USING (user_id)
WHERE user_id IS NOT NULL

-- Each session's pages spelt as step numbers, and matched against each beginning of the funnel.
WITH spelt AS (
    SELECT
        CASE WHEN device_mobile THEN 'mobile' WHEN device_desktop THEN 'desktop' WHEN device_tablet THEN 'tablet'
            ELSE 'other' END AS device,
        array_to_string(list_transform(pages_visited, lambda page: CASE
            WHEN page = '/home' THEN '1' WHEN page = '/products' THEN '2'
            WHEN regexp_full_match(page, '/products/[0-9]+') THEN '3'
            WHEN page = '/cart' THEN '4' WHEN page = '/checkout' THEN '5' ELSE '' END), '') AS trail
    FROM stored_sessions
),
counted AS (
    SELECT device, [
        count(*), count(*) FILTER (trail LIKE '%1%'), count(*) FILTER (trail LIKE '%1%2%'),
        count(*) FILTER (trail LIKE '%1%2%3%'), count(*) FILTER (trail LIKE '%1%2%3%4%'),
        count(*) FILTER (trail LIKE '%1%2%3%4%5%')
    ] AS reached
    FROM spelt GROUP BY device
),
steps AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM counted)
SELECT device, step, reached[step + 1] AS sessions, reached[step + 1] / nullif(reached[step], 0) AS "conversion"
FROM steps

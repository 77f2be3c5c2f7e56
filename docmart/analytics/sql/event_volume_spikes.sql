-- Each hour's count against the 168 hours before it, listed one by one.
WITH firsts AS (SELECT * FROM event_docs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
lasts AS (SELECT * FROM event_docs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1),
hours AS (
    SELECT f.event_type, date_trunc('hour', l."timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        count(*) AS events
    FROM firsts f JOIN lasts l USING (event_id)
    WHERE l."timestamp" IS NOT NULL
    GROUP BY ALL
),
weeks AS (SELECT *, hour_start - to_hours(unnest(range(1, 169))) AS earlier_hour FROM hours),
baselines AS (
    SELECT w.event_type, w.hour_start, w.events, coalesce(h.events, 0) AS earlier
    FROM weeks w LEFT JOIN hours h ON h.event_type IS NOT DISTINCT FROM w.event_type AND h.hour_start = w.earlier_hour
)
SELECT event_type, hour_start, events, avg(earlier) AS baseline_mean,
    CASE WHEN min(earlier) < max(earlier) THEN (events - avg(earlier)) / stddev_pop(earlier) END AS z_score
FROM baselines
GROUP BY event_type, hour_start, events

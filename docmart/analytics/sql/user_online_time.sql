-- Each user's sessions merged into stretches where they overlap or touch.
WITH spans AS (
    SELECT user_id, session_id, epoch_us(start_time) AS begins, epoch_us(end_time) AS ends
    FROM stored_sessions WHERE user_id IS NOT NULL AND end_time > start_time
),
marked AS (
    SELECT *, coalesce(begins > max(ends) OVER earlier, true) AS opens
    FROM spans
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY begins, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
counted AS (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY begins, session_id) AS stretch FROM marked),
merged AS (
    SELECT user_id, count(*) AS members, sum(ends - begins) AS summed, max(ends) - min(begins) AS micros
    FROM counted GROUP BY user_id, stretch
)
SELECT user_id, sum(members)::BIGINT AS sessions, count(*) AS stretches, sum(summed) / 1e6 AS summed_seconds,
    sum(micros) / 1e6 AS online_seconds, max(micros) / 1e6 AS longest_seconds
FROM merged
GROUP BY user_id

-- Users active in each week after their first.
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', start_time AT TIME ZONE 'UTC')::DATE AS monday
    FROM stored_sessions WHERE user_id IS NOT NULL AND start_time IS NOT NULL
),
members AS (SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_users, cohort_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_users

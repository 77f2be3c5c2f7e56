-- Sessions open at each start and each full hour, and the first highest count of the hour.
WITH spans AS (
    SELECT start_time, end_time, date_trunc('hour', start_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
    FROM stored_sessions WHERE end_time > start_time
),
hours AS (SELECT hour_start, count(*) AS started FROM spans GROUP BY hour_start),
moments (hour_start, moment) AS (
    SELECT hour_start, start_time FROM spans UNION SELECT hour_start, hour_start FROM spans
),
levels AS (
    SELECT m.hour_start, moment, count(s.start_time) AS open_sessions
    FROM moments m LEFT JOIN spans s ON s.start_time <= moment AND moment < s.end_time
    GROUP BY m.hour_start, moment
)
SELECT hour_start, started, open_sessions AS peak_open, moment AS peak_at
FROM levels JOIN hours USING (hour_start)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY open_sessions DESC, moment) = 1

-- The alerts that count some login more than once, and whether they depend on that.
SELECT
    user_id,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    count(*) AS failed_count,
    count(DISTINCT coalesce('id ' || login_id, 'row ' || seq)) AS attempts,
    attempts <= 5 AS is_false_alert
FROM login_events
WHERE login_status = 'FAILED' AND user_id IS NOT NULL
GROUP BY user_id, window_start
HAVING failed_count > 5 AND failed_count > attempts

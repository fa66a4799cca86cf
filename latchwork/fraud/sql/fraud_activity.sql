-- For each user asked about, their failures in all and in the newest window.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
),
asked AS (
    SELECT DISTINCT user_id FROM user_lookups WHERE endpoint = 'fraud-activity'
)
SELECT
    user_id,
    count(seq) AS total_failed_logins,
    count(seq) FILTER (window_start = (SELECT max(window_start) FROM failures))
        AS current_failed_logins
FROM asked
LEFT JOIN failures USING (user_id)
GROUP BY user_id

-- Addresses with failures against more than five users in one window.
SELECT
    ip,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    count(DISTINCT user_id) FILTER (login_status = 'FAILED') AS failed_users,
    count(*) FILTER (login_status = 'FAILED') AS failed_count,
    count(DISTINCT user_id) FILTER (login_status = 'SUCCESS') AS succeeded_users
FROM login_events
WHERE ip IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
HAVING failed_users > 5

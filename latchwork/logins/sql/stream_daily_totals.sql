-- Each user's logins per day.
SELECT
    timezone('UTC', event_time)::DATE AS event_date,
    user_id,
    count(*) AS logins,
    count(*) FILTER (login_status = 'FAILED') AS failures,
    count(*) FILTER (login_status = 'SUCCESS') AS successes,
    min(event_time) AS first_login,
    max(event_time) AS last_login
FROM login_events
WHERE user_id IS NOT NULL
GROUP BY ALL

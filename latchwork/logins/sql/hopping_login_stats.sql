-- Failures and successes per user in 30-minute windows that start every five minutes.
WITH placed AS (
    SELECT
        user_id, login_status,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest(range(0, 30, 5)))
            AS window_start
    FROM login_events
    WHERE user_id IS NOT NULL
)
SELECT
    user_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
    count(*) FILTER (login_status = 'FAILED') AS fail_count,
    count(*) FILTER (login_status = 'SUCCESS') AS success_count
FROM placed
GROUP BY user_id, window_start

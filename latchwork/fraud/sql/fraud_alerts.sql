-- The last alert of each user and window with more than five failures.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
),
alerts AS (
    SELECT user_id, window_start, count(*) AS failed_count
    FROM failures
    GROUP BY ALL
    HAVING count(*) > 5
)
SELECT
    user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, failed_count,
    'FRAUD_ALERT - Failed Attempts: ' || failed_count AS alert
FROM alerts

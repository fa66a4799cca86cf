-- An alert for each failure beyond the fifth of its user and window, in arrival order.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, window_start ORDER BY seq) AS failed_count
    FROM failures
)
SELECT
    seq, user_id, window_start, failed_count,
    'FRAUD_ALERT - Failed Attempts: ' || failed_count AS alert
FROM numbered
WHERE failed_count > 5

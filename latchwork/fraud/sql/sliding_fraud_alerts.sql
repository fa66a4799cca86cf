-- The failures with more than five of the user's failures in the ten minutes up to them.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
)
SELECT
    seq, user_id, event_time,
    count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 599999999 PRECEDING
    ) AS trailing_count,
    count(*) OVER (PARTITION BY user_id, window_start) <= 5 AS missed
FROM failures
QUALIFY trailing_count > 5

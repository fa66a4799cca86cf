-- Runs of a user's alerts in consecutive windows.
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
),
runs AS (
    SELECT
        *,
        epoch_ms(window_start) // 600000
            - row_number() OVER (PARTITION BY user_id ORDER BY window_start) AS run
    FROM alerts
)
SELECT
    user_id,
    min(window_start) AS episode_start,
    max(window_start) + INTERVAL 10 MINUTE AS episode_end,
    count(*) AS alert_windows,
    sum(failed_count)::BIGINT AS failed_count,
    max(failed_count) AS peak_count
FROM runs
GROUP BY user_id, run

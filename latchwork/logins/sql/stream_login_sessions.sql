-- Each user's attempts, split wherever more than 30 minutes pass between two.
WITH gaps AS (
    SELECT
        *,
        epoch_ms(event_time)
            - lag(epoch_ms(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM login_events
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY event_time) AS n
    FROM gaps
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS attempts,
    count(*) FILTER (login_status = 'FAILED') AS failures,
    count(*) FILTER (login_status = 'SUCCESS') AS successes
FROM numbered
GROUP BY user_id, n

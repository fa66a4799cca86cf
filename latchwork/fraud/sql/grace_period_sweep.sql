-- The failures and alerts that each grace period loses to late arrival.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
),
graces AS (
    SELECT unnest([0, 60, 600, 3600, 86400]) AS grace_seconds
),
timed AS (
    SELECT
        user_id, window_start,
        epoch_ms(max(event_time) OVER (ORDER BY seq)) - epoch_ms(window_start) - 600000 AS overdue
    FROM failures
),
windows AS (
    SELECT
        grace_seconds,
        count(*) AS total,
        count(*) FILTER (overdue < grace_seconds * 1000) AS kept
    FROM (SELECT *, unnest((SELECT list(grace_seconds) FROM graces)) AS grace_seconds FROM timed)
    GROUP BY grace_seconds, user_id, window_start
)
SELECT
    grace_seconds,
    coalesce(sum(total - kept), 0)::BIGINT AS dropped,
    count(*) FILTER (kept > 5) AS alerts,
    count(*) FILTER (total > 5 AND kept <= 5) AS lost_alerts
FROM graces
LEFT JOIN windows USING (grace_seconds)
GROUP BY grace_seconds

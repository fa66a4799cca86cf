-- The users with an alert, a high-risk login or both.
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
risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country) AND NOT tombstone
),
alerted AS (
    SELECT user_id, count(*) AS n FROM alerts GROUP BY user_id
),
risky AS (
    SELECT l.user_id, count(DISTINCT l.seq) AS n
    FROM login_events l
    JOIN user_events u
        ON l.user_id = u.user_id AND abs(epoch_ms(l.event_time) - epoch_ms(u.event_time)) <= 3600000
    JOIN risk r ON r.country = u.country
    WHERE login_status = 'FAILED' AND device <> 'CORPORATE_DEVICE'
        AND salary > 100000 AND NOT isnan(salary) AND risk_level = 'HIGH'
    GROUP BY l.user_id
)
SELECT
    user_id,
    coalesce(alerted.n, 0) AS alerts,
    coalesce(risky.n, 0) AS high_risk_logins,
    CASE WHEN risky.n IS NULL THEN 'burst' WHEN alerted.n IS NULL THEN 'high_risk' ELSE 'both' END
        AS caught_by
FROM alerted
FULL JOIN risky USING (user_id)

-- Logins per day by the country and risk that held at each login.
WITH profiles AS (
    SELECT * FROM user_events
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, event_time)
),
risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country, event_time)
)
SELECT
    timezone('UTC', l.event_time)::DATE AS event_date,
    coalesce(u.country, 'UNKNOWN') AS country,
    coalesce(if(r.tombstone, NULL, r.risk_level), 'UNKNOWN') AS risk_level,
    count(*) AS logins,
    count(*) FILTER (l.login_status = 'FAILED') AS failures,
    count(DISTINCT l.user_id) AS users,
    count(*) FILTER (l.login_status = 'FAILED') / count(*) AS failure_rate
FROM login_events l
ASOF LEFT JOIN profiles u ON u.user_id = l.user_id AND l.event_time >= u.event_time
ASOF LEFT JOIN risk r ON r.country = u.country AND l.event_time >= r.event_time
GROUP BY 1, 2, 3

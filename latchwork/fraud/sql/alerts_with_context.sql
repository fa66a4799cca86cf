-- Every alert with the user's last record before its window ends, department and risk.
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
profiles AS (
    SELECT * FROM user_events
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, event_time)
),
departments AS (
    SELECT * FROM department_events
    WHERE department_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY department_id) AND NOT tombstone
),
risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country) AND NOT tombstone
)
SELECT
    a.user_id, a.window_start, a.failed_count, u.name, u.country, u.department_id, u.salary,
    d.department_name, r.risk_level
FROM alerts a
ASOF LEFT JOIN profiles u
    ON u.user_id = a.user_id AND a.window_start + INTERVAL 10 MINUTE > u.event_time
LEFT JOIN departments d ON d.department_id = u.department_id
LEFT JOIN risk r ON r.country = u.country

-- The activity that meets the high-risk rule.
WITH risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country) AND NOT tombstone
)
SELECT
    l.seq AS login_seq, u.seq AS user_seq, greatest(l.event_time, u.event_time) AS event_time,
    l.user_id, l.login_id, l.login_status, l.device, u.country, u.salary, r.risk_level
FROM login_events l
JOIN user_events u
    ON l.user_id = u.user_id AND abs(epoch_ms(l.event_time) - epoch_ms(u.event_time)) <= 3600000
JOIN risk r ON r.country = u.country
WHERE login_status = 'FAILED' AND device <> 'CORPORATE_DEVICE'
    AND salary > 100000 AND NOT isnan(salary) AND risk_level = 'HIGH'

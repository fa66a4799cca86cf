-- The five countries with the most failed activity.
WITH risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country) AND NOT tombstone
)
SELECT u.country, r.risk_level, count(*) AS failed_count
FROM login_events l
JOIN user_events u
    ON l.user_id = u.user_id AND abs(epoch_ms(l.event_time) - epoch_ms(u.event_time)) <= 3600000
JOIN risk r ON r.country = u.country
WHERE l.login_status = 'FAILED'
GROUP BY ALL
ORDER BY failed_count DESC, u.country
LIMIT 5

-- The user records whose country is rated, with its current risk.
WITH risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country) AND NOT tombstone
)
SELECT u.seq, u.name, u.country, u.salary, r.risk_level
FROM user_events u
JOIN risk r USING (country)

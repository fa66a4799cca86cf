-- The user records whose country was rated at their time, with that rating.
WITH risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country, event_time)
)
SELECT u.seq, u.event_time, u.user_id, u.country, r.seq AS risk_seq, r.risk_level
FROM user_events u
ASOF JOIN risk r ON r.country = u.country AND u.event_time >= r.event_time
WHERE NOT r.tombstone

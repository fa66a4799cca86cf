-- The logins that reach no activity, with the first reason that applies.
WITH risk AS (
    SELECT * FROM country_risk_events
    QUALIFY seq = max(seq) OVER (PARTITION BY country) AND NOT tombstone
),
pairs AS (
    SELECT l.seq, u.country
    FROM login_events l
    JOIN user_events u
        ON l.user_id = u.user_id AND abs(epoch_ms(l.event_time) - epoch_ms(u.event_time)) <= 3600000
)
SELECT
    seq, login_id, user_id, event_time,
    CASE
        WHEN user_id IS NULL THEN 'no_user_id'
        WHEN NOT EXISTS (FROM user_events u WHERE u.user_id = l.user_id) THEN 'unknown_user'
        WHEN seq NOT IN (SELECT seq FROM pairs) THEN 'outside_hour'
        ELSE 'unknown_country'
    END AS reason
FROM login_events l
WHERE seq NOT IN (SELECT pairs.seq FROM pairs JOIN risk USING (country))

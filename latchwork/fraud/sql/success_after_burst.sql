-- The successes with more than five of the user's failures in the ten minutes before.
SELECT
    s.seq, s.login_id, s.user_id, s.event_time, s.device, s.ip,
    count(*) AS prior_failures,
    count(*) FILTER (f.ip = s.ip) AS same_ip_failures
FROM login_events s
JOIN login_events f ON f.user_id = s.user_id
    AND epoch_us(s.event_time) - epoch_us(f.event_time) BETWEEN 1 AND 600000000
WHERE s.login_status = 'SUCCESS' AND f.login_status = 'FAILED'
GROUP BY ALL
HAVING count(*) > 5

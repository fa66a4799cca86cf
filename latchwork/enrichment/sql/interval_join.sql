-- Logins paired with their user's records from within an hour.
SELECT
    l.seq AS login_seq, u.seq AS user_seq, l.user_id, l.login_id, u.status AS user_status,
    greatest(l.event_time, u.event_time) AS event_time,
    epoch_ms(l.event_time) - epoch_ms(u.event_time) AS gap_ms
FROM login_events l
JOIN user_events u
    ON l.user_id = u.user_id AND abs(epoch_ms(l.event_time) - epoch_ms(u.event_time)) <= 3600000

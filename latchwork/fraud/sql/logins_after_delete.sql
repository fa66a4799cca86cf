-- The logins whose user's latest record at the time was a delete.
WITH profiles AS (
    SELECT * FROM user_events
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, event_time)
)
SELECT l.seq, l.login_id, l.user_id, l.login_status, l.event_time, u.event_time AS deleted_at
FROM login_events l
ASOF JOIN profiles u ON u.user_id = l.user_id AND l.event_time >= u.event_time
WHERE u.status = 'DELETED'

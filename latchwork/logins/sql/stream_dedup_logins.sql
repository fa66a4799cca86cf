-- The first row of each login id, and all rows without one.
SELECT seq, event_time, login_id, user_id, login_status, device, ip, login_time
FROM login_events
QUALIFY login_id IS NULL OR seq = min(seq) OVER (PARTITION BY login_id)

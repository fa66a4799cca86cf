-- Every failed login, once for each of the two jobs.
SELECT unnest(['resumed', 'replayed']) AS job, seq, event_time, login_id, user_id, device, ip
FROM login_events
WHERE login_status = 'FAILED'

-- Each user's first success from a device, except for their very first device.
WITH firsts AS (
    SELECT * FROM login_events
    WHERE login_status = 'SUCCESS' AND user_id IS NOT NULL AND device IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, device)
)
SELECT
    seq, event_time, user_id, device, ip,
    row_number() OVER (PARTITION BY user_id ORDER BY seq) - 1 AS known_devices
FROM firsts
QUALIFY known_devices > 0

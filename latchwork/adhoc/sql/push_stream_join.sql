-- Logins paired with user records, with the department as known once both had arrived.
WITH departments AS (
    SELECT is_early, changes.*
    FROM department_events changes, (VALUES (true), (false)) waves(is_early)
    WHERE NOT is_early OR event_time < TIMESTAMPTZ '2024-03-04 00:00:00+00'
    QUALIFY seq = max(seq) OVER (PARTITION BY is_early, department_id) AND NOT tombstone
),
pairs AS (
    SELECT
        l.seq AS login_seq, u.seq AS user_seq, greatest(l.event_time, u.event_time) AS event_time,
        u.user_id, l.login_id, l.login_status, u.department_id,
        greatest(l.ingest_time, u.ingest_time) < TIMESTAMPTZ '2024-03-04 00:00:00+00' AS is_early
    FROM login_events l
    JOIN user_events u
        ON l.user_id = u.user_id AND abs(epoch_ms(l.event_time) - epoch_ms(u.event_time)) <= 3600000
)
SELECT pairs.* EXCLUDE (is_early), d.department_name, d.department_budget
FROM pairs
LEFT JOIN departments d ON d.department_id = pairs.department_id AND d.is_early = pairs.is_early

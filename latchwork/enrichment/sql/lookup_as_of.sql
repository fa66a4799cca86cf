-- Every user record with the version of its department that held at its time.
SELECT
    u.seq, u.event_time, u.user_id, u.department_id,
    if(d.tombstone, NULL, d.seq) AS department_seq,
    if(d.tombstone, NULL, d.department_name) AS department_name,
    if(d.tombstone, NULL, d.department_budget) AS department_budget
FROM user_events u
LEFT JOIN department_events d ON d.department_id = u.department_id AND d.event_time <= u.event_time
QUALIFY row_number() OVER (PARTITION BY u.seq ORDER BY d.event_time DESC, d.seq DESC) = 1

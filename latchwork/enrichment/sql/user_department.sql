-- Every user record with its current department, or with nulls.
WITH departments AS (
    SELECT * FROM department_events
    WHERE department_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY department_id) AND NOT tombstone
)
SELECT
    u.seq, u.event_time, u.department_id, u.user_id, u.name, u.salary,
    d.department_name, d.department_budget
FROM user_events u
LEFT JOIN departments d USING (department_id)

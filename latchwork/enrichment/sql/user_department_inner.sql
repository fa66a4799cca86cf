-- The user records whose department exists, with its name and budget.
WITH departments AS (
    SELECT * FROM department_events
    WHERE department_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY department_id) AND NOT tombstone
)
SELECT u.seq, u.name, u.salary, d.department_name, d.department_budget
FROM user_events u
JOIN departments d USING (department_id)

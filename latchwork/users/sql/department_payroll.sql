-- Each department's members and their salaries against its budget.
WITH latest AS (
    SELECT * FROM user_events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, seq DESC) = 1
),
departments AS (
    SELECT * FROM department_events
    WHERE department_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY department_id) AND NOT tombstone
),
members AS (
    SELECT department_id, count(*) AS heads, sum(salary) FILTER (NOT isnan(salary)) AS pay
    FROM latest
    WHERE status IS DISTINCT FROM 'DELETED' AND department_id IS NOT NULL
    GROUP BY department_id
)
SELECT
    department_id, department_name, department_budget,
    coalesce(heads, 0) AS headcount,
    coalesce(pay, 0) AS payroll,
    coalesce(pay, 0) / nullif(department_budget, 0) AS budget_share
FROM departments
FULL JOIN members USING (department_id)

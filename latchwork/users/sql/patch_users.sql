-- The user table with each user's last valid name and salary from the updates.
WITH net AS (
    SELECT
        user_id,
        arg_max(name, seq) FILTER (name IS NOT NULL) AS name,
        arg_max(salary, seq) FILTER (salary > 0 AND NOT isnan(salary)) AS salary,
        count(*) AS updates
    FROM user_commands
    WHERE op = 'UPDATE'
    GROUP BY user_id
)
SELECT
    a.* REPLACE (coalesce(net.name, a.name) AS name, coalesce(net.salary, a.salary) AS salary),
    coalesce(net.updates, 0) AS updates
FROM user_accounts a
LEFT JOIN net USING (user_id)

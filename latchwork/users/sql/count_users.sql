-- The number of users before and after the command log.
WITH requests AS (
    SELECT
        *,
        coalesce(user_id, if(op = 'CREATE', md5(seq::VARCHAR)::UUID::VARCHAR, NULL)) AS id,
        op = 'CREATE' AND name || email || country || department_id || status IS NOT NULL AS creates
    FROM user_commands
),
judged AS (
    SELECT
        *,
        coalesce(
            arg_max(creates, seq) FILTER (creates OR op = 'DELETE') OVER earlier,
            id IN (SELECT user_id FROM user_accounts),
            false
        ) AS existed
    FROM requests
    WINDOW earlier AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
),
totals AS (
    SELECT
        (SELECT count(*) FROM user_accounts) AS users_before,
        count(*) FILTER (creates AND NOT existed) AS created,
        count(*) FILTER (op = 'DELETE' AND existed) AS deleted
    FROM judged
)
SELECT *, users_before + created - deleted AS user_count FROM totals

-- The user table after the last command.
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
steps AS (
    SELECT
        1 AS phase, seq, event_time, op, id AS user_id, name, email, country, department_id,
        coalesce(salary, 0) AS salary, status, epoch_ms(event_time) AS created_timestamp
    FROM judged
    WHERE if(existed, op IN ('UPDATE', 'DELETE'), creates)
    UNION ALL BY NAME
    SELECT 0 AS phase, 'CREATE' AS op, * FROM user_accounts
),
states AS (
    SELECT
        phase, seq, event_time, op, user_id,
        last_value(if(op = 'CREATE', s, NULL) IGNORE NULLS) OVER so_far AS created,
        last_value(if(op = 'CREATE' OR (op = 'UPDATE' AND name IS NOT NULL), s, NULL) IGNORE NULLS)
            OVER so_far AS named,
        last_value(
            if(op = 'CREATE' OR (op = 'UPDATE' AND salary > 0 AND NOT isnan(salary)), s, NULL)
            IGNORE NULLS
        ) OVER so_far AS paid
    FROM steps s
    WINDOW so_far AS (PARTITION BY user_id ORDER BY phase, seq)
)
SELECT
    user_id, named.name, created.email, created.country, created.department_id, paid.salary,
    created.status, created.created_timestamp
FROM states
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY phase DESC, seq DESC) = 1
    AND op <> 'DELETE'

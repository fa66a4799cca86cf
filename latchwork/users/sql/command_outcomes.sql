-- Whether each command is accepted, and if not, why.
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
)
SELECT
    seq, op, user_id,
    CASE
        WHEN creates THEN if(existed, 'duplicate', 'ok')
        WHEN op IN ('UPDATE', 'DELETE') THEN if(existed, 'ok', 'not_found')
        ELSE 'invalid'
    END AS outcome
FROM judged

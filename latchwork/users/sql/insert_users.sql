-- The user table with the first complete create of each new id added.
WITH requests AS (
    SELECT
        *,
        coalesce(user_id, if(op = 'CREATE', md5(seq::VARCHAR)::UUID::VARCHAR, NULL)) AS id,
        op = 'CREATE' AND name || email || country || department_id || status IS NOT NULL AS creates
    FROM user_commands
)
SELECT *, NULL::BIGINT AS create_seq FROM user_accounts
UNION ALL
SELECT
    id, name, email, country, department_id, coalesce(salary, 0), status, epoch_ms(event_time), seq
FROM requests
WHERE creates AND id NOT IN (SELECT user_id FROM user_accounts)
QUALIFY seq = min(seq) OVER (PARTITION BY id)

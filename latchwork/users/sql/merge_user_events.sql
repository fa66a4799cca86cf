-- Each user's latest record unless it is a delete, and the accounts without any record.
WITH latest AS (
    SELECT * FROM user_events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, seq DESC) = 1
)
SELECT
    user_id, name, email, country, department_id, salary, status, created_timestamp,
    seq AS last_seq
FROM latest
WHERE status IS DISTINCT FROM 'DELETED'
UNION ALL BY NAME
SELECT * FROM user_accounts WHERE user_id NOT IN (SELECT user_id FROM latest)

-- Each user's versions with their periods of validity.
WITH settled AS (
    SELECT *, struct_pack(name, email, country, department_id, salary, status) AS profile
    FROM user_events
    WHERE user_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, event_time)
),
changes AS (
    SELECT * FROM settled
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY event_time)
),
periods AS (
    SELECT *, lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS valid_to
    FROM changes
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY event_time))::INT AS version,
    event_time AS valid_from, valid_to, name, email, country, department_id, salary, status
FROM periods
WHERE status IS DISTINCT FROM 'DELETED'

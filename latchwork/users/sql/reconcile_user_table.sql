-- The users on whom the table and their latest record disagree.
WITH latest AS (
    SELECT * FROM user_events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, seq DESC) = 1
),
compared AS (
    SELECT
        coalesce(a.user_id, e.user_id) AS user_id,
        concat_ws(
            ',',
            if(a.name IS DISTINCT FROM e.name, 'name', NULL),
            if(a.email IS DISTINCT FROM e.email, 'email', NULL),
            if(a.country IS DISTINCT FROM e.country, 'country', NULL),
            if(a.department_id IS DISTINCT FROM e.department_id, 'department_id', NULL),
            if(a.salary IS DISTINCT FROM e.salary, 'salary', NULL),
            if(a.status IS DISTINCT FROM e.status, 'status', NULL),
            if(a.created_timestamp IS DISTINCT FROM e.created_timestamp, 'created_timestamp', NULL)
        ) AS differing,
        CASE
            WHEN e.user_id IS NULL THEN 'missing_in_stream'
            WHEN a.user_id IS NULL THEN if(e.status = 'DELETED', NULL, 'missing_in_table')
            WHEN e.status = 'DELETED' THEN 'deleted_in_stream'
            WHEN differing <> '' THEN 'differs'
        END AS issue
    FROM user_accounts a
    FULL JOIN latest e ON e.user_id = a.user_id
)
SELECT user_id, issue, if(issue = 'differs', differing, NULL) AS differing_fields
FROM compared
WHERE issue IS NOT NULL

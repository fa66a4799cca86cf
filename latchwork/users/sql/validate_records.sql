-- Every user record with the required fields that it lacks.
WITH checked AS (
    SELECT
        seq, user_id,
        concat_ws(
            ',',
            if(user_id IS NULL, 'user_id', NULL),
            if(name IS NULL, 'name', NULL),
            if(email IS NULL, 'email', NULL),
            if(country IS NULL, 'country', NULL),
            if(department_id IS NULL, 'department_id', NULL),
            if(salary IS NULL, 'salary', NULL),
            if(status IS NULL, 'status', NULL),
            if(created_timestamp IS NULL, 'created_timestamp', NULL)
        ) AS missing_fields
    FROM user_events
)
SELECT seq, user_id, missing_fields = '' AS is_valid, missing_fields FROM checked

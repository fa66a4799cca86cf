-- The user table under the service's own field names.
SELECT
    user_id AS "userId", name, email, country, department_id AS "departmentId", salary, status,
    created_timestamp AS "createdTimestamp"
FROM user_accounts

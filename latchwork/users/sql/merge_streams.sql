-- All user records and all accounts, each marked with its producer.
SELECT
    'events' AS producer, event_time,
    user_id, name, email, country, department_id, salary, status, created_timestamp
FROM user_events
UNION ALL BY NAME
SELECT 'accounts' AS producer, timezone('UTC', epoch_ms(created_timestamp)) AS event_time, *
FROM user_accounts

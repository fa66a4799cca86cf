-- Each day's ten users with the most failed logins.
WITH daily AS (
    SELECT
        timezone('UTC', event_time)::DATE AS event_date, user_id,
        count(*) AS failed_count, count(DISTINCT ip) AS addresses
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY failed_count DESC, user_id))::INT AS place,
    user_id, failed_count, addresses
FROM daily
QUALIFY place <= 10

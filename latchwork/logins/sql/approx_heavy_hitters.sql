-- The users and addresses with at least 0.2% of all failures.
WITH failures AS (
    SELECT * FROM login_events WHERE login_status = 'FAILED'
),
items AS (
    SELECT 'user' AS kind, user_id AS item FROM failures
    UNION ALL
    SELECT 'ip', ip FROM failures
)
SELECT kind, item, count(*) AS failed_count
FROM items
WHERE item IS NOT NULL
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM failures)

-- Each request for a user, with the account if there is one.
WITH requests AS (
    SELECT DISTINCT request_id, user_id FROM user_lookups WHERE endpoint = 'user'
)
SELECT r.request_id, r.user_id, a.user_id IS NOT NULL AS is_found, a.* EXCLUDE (user_id)
FROM requests r
LEFT JOIN user_accounts a ON a.user_id = r.user_id

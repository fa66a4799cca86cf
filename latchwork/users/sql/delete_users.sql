-- The users that no delete names.
SELECT * FROM user_accounts a
WHERE NOT EXISTS (FROM user_commands c WHERE c.op = 'DELETE' AND c.user_id = a.user_id)

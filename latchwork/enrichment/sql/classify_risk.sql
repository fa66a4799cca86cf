-- Every user record rated by the fixed list of high-risk countries.
SELECT seq, user_id, country, if(country IN ('RU', 'CN', 'NG'), 'HIGH', 'LOW') AS risk_level
FROM user_events

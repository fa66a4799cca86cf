-- The complete and incomplete logins of each day.
WITH checked AS (
    SELECT
        *,
        login_id || user_id || login_status || device || ip || login_time IS NOT NULL AS complete
    FROM login_events
)
SELECT
    timezone('UTC', event_time)::DATE AS event_date,
    count(*) FILTER (complete) AS archived_rows,
    count(*) FILTER (NOT complete) AS quarantined_rows,
    count(DISTINCT user_id) FILTER (complete) AS users,
    min(seq) FILTER (complete) AS first_seq,
    max(seq) FILTER (complete) AS last_seq
FROM checked
GROUP BY ALL

-- For each request, the failures so far in its window, and those that had arrived.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
),
requests AS (
    SELECT DISTINCT
        request_id, user_id, request_time,
        time_bucket(INTERVAL 10 MINUTE, request_time) AS window_start
    FROM user_lookups
    WHERE endpoint = 'fraud-activity'
)
SELECT
    r.*,
    count(f.seq) AS failed_count,
    count(f.seq) FILTER (f.ingest_time <= r.request_time) AS known_count
FROM requests r
LEFT JOIN failures f
    ON f.user_id = r.user_id AND f.window_start = r.window_start AND f.event_time <= r.request_time
GROUP BY ALL

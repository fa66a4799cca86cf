-- All rows per message key and ten-minute window.
SELECT
    record_key,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
    count(*) AS record_count
FROM login_events
WHERE record_key IS NOT NULL
GROUP BY ALL

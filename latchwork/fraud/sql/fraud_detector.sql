-- Alerts from raw messages, leaving out those whose window their partition had closed.
WITH failures AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM topic_messages
    WHERE topic = 'login-events' AND record_key IS NOT NULL
        AND regexp_matches(hex(payload), '^(..)*' || hex('FAILED'))
),
on_time AS (
    SELECT * FROM failures
    QUALIFY max(event_time) OVER (PARTITION BY topic_partition ORDER BY topic_offset)
        < window_start + INTERVAL 10 MINUTE
),
counts AS (
    SELECT record_key, window_start, count(*) AS failed_count FROM on_time GROUP BY ALL
)
SELECT
    record_key, window_start, window_start + INTERVAL 10 MINUTE AS window_end, failed_count,
    'FRAUD_ALERT - Failed Attempts: ' || failed_count AS alert
FROM counts
WHERE failed_count > 5

-- Alerts and their agreement with verdicts, for each threshold from 1 to 20.
WITH failures AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM login_events
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
),
counts AS (
    SELECT user_id, window_start, count(*) AS failed_count FROM failures GROUP BY ALL
),
judged AS (
    SELECT login_id, is_fraud, coalesce(max(failed_count), 0) AS peak
    FROM login_reviews
    LEFT JOIN (failures JOIN counts USING (user_id, window_start)) USING (login_id)
    WHERE is_fraud IS NOT NULL AND login_id IN (SELECT login_id FROM login_events)
    GROUP BY ALL
)
SELECT
    t::INT AS threshold,
    (SELECT count(*) FROM counts WHERE failed_count > t) AS alerts,
    (SELECT count(DISTINCT user_id) FROM counts WHERE failed_count > t) AS alerted_users,
    (SELECT count(*) FROM judged WHERE is_fraud AND peak > t) AS true_positives,
    (SELECT count(*) FROM judged WHERE NOT is_fraud AND peak > t) AS false_positives,
    (SELECT count(*) FROM judged WHERE is_fraud AND peak <= t) AS false_negatives
FROM generate_series(1, 20) AS thresholds(t)

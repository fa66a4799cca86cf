-- Arrivals and waiting messages per partition and hour, counted at every instant that matters.
WITH messages AS (
    SELECT topic, topic_partition, event_time, ingest_time
    FROM topic_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY topic, topic_partition, topic_offset ORDER BY ingest_time
    ) = 1
),
involved AS (
    SELECT *, unnest(generate_series(
        date_trunc('hour', least(event_time, ingest_time)),
        date_trunc('hour', ingest_time),
        INTERVAL 1 HOUR
    )) AS hour_start
    FROM messages
),
instants AS (
    SELECT topic, topic_partition, hour_start, hour_start AS instant FROM involved
    UNION
    SELECT topic, topic_partition, hour_start, event_time FROM involved
    WHERE date_trunc('hour', event_time) = hour_start
),
levels AS (
    SELECT topic, topic_partition, hour_start,
        count(*) FILTER (event_time <= instant AND instant < ingest_time) AS waiting
    FROM instants JOIN involved USING (topic, topic_partition, hour_start)
    GROUP BY topic, topic_partition, hour_start, instant
),
peaks AS (
    SELECT topic, topic_partition, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end,
        max(waiting) AS peak_backlog
    FROM levels
    GROUP BY ALL
)
SELECT topic, topic_partition, hour_start,
    count(*) FILTER (ingest_time < hour_end) AS received,
    peak_backlog,
    count(*) FILTER (event_time < hour_end AND ingest_time >= hour_end) AS end_backlog,
    max(epoch_ms(hour_end) - epoch_ms(event_time))
        FILTER (event_time < hour_end AND ingest_time >= hour_end) AS oldest_wait_ms
FROM involved JOIN peaks USING (topic, topic_partition, hour_start)
GROUP BY topic, topic_partition, hour_start, peak_backlog

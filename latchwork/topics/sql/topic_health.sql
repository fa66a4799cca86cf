-- A profile of every topic partition.
WITH messages AS (
    SELECT *, count(*) - 1 AS repeats FROM topic_messages GROUP BY ALL
),
placed AS (
    SELECT
        *,
        max(event_time) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS reached,
        count(record_key) OVER (PARTITION BY topic, topic_partition, record_key) AS key_messages
    FROM messages
)
SELECT
    topic, topic_partition,
    count(*) AS messages,
    sum(repeats)::BIGINT AS copies,
    min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset,
    count(*) - count(record_key) AS null_keys,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    max(key_messages) AS top_key_messages,
    count(*) FILTER (event_time < reached) AS out_of_order
FROM placed
GROUP BY topic, topic_partition

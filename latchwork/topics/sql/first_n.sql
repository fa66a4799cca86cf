-- The first five messages of every topic.
WITH messages AS (
    SELECT DISTINCT * FROM topic_messages
)
SELECT
    topic,
    (row_number() OVER (PARTITION BY topic ORDER BY event_time, topic_offset, topic_partition))::INT
        AS place,
    topic_partition, topic_offset, event_time, record_key, hex(payload) AS payload_hex
FROM messages
QUALIFY place <= 5

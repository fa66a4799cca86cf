-- The last message of each key in each partition, unless it deletes the key.
WITH messages AS (
    SELECT DISTINCT * FROM topic_messages
)
SELECT topic, topic_partition, record_key, topic_offset, event_time, hex(payload) AS payload_hex
FROM messages
WHERE record_key IS NOT NULL
QUALIFY topic_offset = max(topic_offset) OVER (PARTITION BY topic, topic_partition, record_key)
    AND payload IS NOT NULL

-- The last value under each top-level name of the messages that are one JSON object.
SELECT topic_partition, topic_offset, broker_time, member.key AS name, member.type AS kind,
    member.value ->> '$' AS text
FROM txn_messages AS message,
    json_each(CASE WHEN json_valid(message.value) AND regexp_matches(message.value, '^\s*\{')
                   THEN message.value ELSE '{}' END) AS member
QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset, member.key ORDER BY member.id DESC) = 1

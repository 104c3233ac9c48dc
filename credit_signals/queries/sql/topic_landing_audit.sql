WITH traced AS (
    SELECT topic_partition, topic_offset,
        CASE WHEN transaction_id IS NULL OR account_id IS NULL THEN 'unidentified'
             WHEN EXISTS (
                 FROM bronze_transactions AS stored
                 WHERE stored.transaction_id = sent.transaction_id AND stored.account_id = sent.account_id
                   AND stored.amount IS NOT DISTINCT FROM sent.amount
                   AND stored.merchant_id IS NOT DISTINCT FROM sent.merchant_id
                   AND stored.transaction_type IS NOT DISTINCT FROM sent.transaction_type
                   AND stored."timestamp" IS NOT DISTINCT FROM sent."timestamp"
             ) THEN 'landed' ELSE 'pending' END AS state
    FROM ${decoded_messages} AS sent
)
SELECT topic_partition, count(*) AS messages,
    count(*) FILTER (state = 'unidentified') AS unidentified,
    count(*) FILTER (state = 'landed') AS landed,
    count(*) FILTER (state = 'pending') AS pending,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    min(topic_offset) FILTER (state = 'pending') AS first_pending_offset
FROM traced GROUP BY topic_partition

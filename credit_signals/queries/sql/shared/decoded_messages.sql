-- Every message with its six event fields and _corrupt_record.
WITH members AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) END AS number
    FROM ${message_members}
), fields AS (
    SELECT topic_partition, topic_offset,
        max(whole) FILTER (name = 'transaction_id') AS transaction_id,
        max(whole) FILTER (name = 'account_id') AS account_id,
        max(number) FILTER (name = 'amount') AS amount,
        max(text) FILTER (name = 'merchant_id') AS merchant_id,
        max(text) FILTER (name = 'transaction_type') AS transaction_type,
        max(text) FILTER (name = 'timestamp') AS "timestamp",
        bool_or(kind <> 'NULL' AND (name IN ('transaction_id', 'account_id') AND whole IS NULL
                                    OR name = 'amount' AND number IS NULL)) AS mistyped
    FROM members GROUP BY ALL
)
SELECT * EXCLUDE (mistyped), coalesce(regexp_full_match(value, '\s*'), true) AS blank,
    CASE WHEN NOT blank AND (mistyped OR NOT (json_valid(value) AND regexp_matches(value, '^\s*\{')))
         THEN value END AS _corrupt_record
FROM txn_messages LEFT JOIN fields USING (topic_partition, topic_offset)

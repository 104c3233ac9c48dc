SELECT name AS field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS messages,
    make_timestamp(min(epoch_us(broker_time))) AS first_seen,
    make_timestamp(max(epoch_us(broker_time))) AS last_seen,
    name IN ('transaction_id', 'account_id', 'amount', 'merchant_id', 'transaction_type', 'timestamp') AS declared
FROM ${message_members} GROUP BY ALL

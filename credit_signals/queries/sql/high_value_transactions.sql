SELECT transaction_id, account_id, event_timestamp, amount,
    (sum(amount) OVER account)::DOUBLE / count(*) OVER account AS avg_amount_30d,
    (amount::DECIMAL(38, 2) * count(*) OVER account >= 2 * sum(amount) OVER account)::INT AS is_high_value_txn
FROM ${march_silver} WINDOW account AS (PARTITION BY account_id)

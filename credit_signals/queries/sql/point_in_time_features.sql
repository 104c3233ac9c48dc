SELECT transaction_id, account_id, event_timestamp, amount,
    count(*) OVER history AS prior_count,
    coalesce(sum(amount) OVER history, 0)::DOUBLE AS prior_spend,
    max(event_timestamp) OVER history AS previous_timestamp,
    coalesce(amount::DECIMAL(38, 2) * count(*) OVER history >= 2 * sum(amount) OVER history, false)::INT
        AS is_high_value_txn
FROM ${clean_transactions}
WINDOW history AS (
    PARTITION BY account_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)

WITH events AS (
    SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp" FROM bronze_transactions
    UNION
    SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp" FROM ${decoded_messages}
)
SELECT account_id, sum(money)::DOUBLE AS spend_30d, count(*) AS txn_count_30d,
    ((sum(money) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS spend_per_txn_30d,
    0 AS recency_days_is_inactive_30d,
    (count(*) <= 2 AND spend_per_txn_30d > 40000)::INT AS behavioral_stress_flag
FROM ${typed_events}
WHERE fault IS NULL AND event_date BETWEEN '2024-03-31' AND '2024-04-30'
GROUP BY account_id

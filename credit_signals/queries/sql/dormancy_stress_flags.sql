WITH features AS (
    SELECT account_id, sum(amount)::DOUBLE AS spend, count(*) AS txn_count,
        ((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS spend_per_txn,
        (DATE '2024-03-31' - max(event_date))::INT AS recency_days, (recency_days > 30)::INT AS inactive_flag
    FROM ${clean_transactions} WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31' GROUP BY account_id
)
SELECT *,
    ['none', 'inactive', 'sparse', 'both'][
        1 + (inactive_flag = 1 AND spend_per_txn > 35000)::INT + 2 * (txn_count <= 2 AND spend_per_txn > 40000)::INT
    ] AS stress_reason,
    (stress_reason <> 'none')::INT AS behavioral_stress_flag
FROM features

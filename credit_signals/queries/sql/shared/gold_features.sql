-- Every gold row's features and stress flag.
SELECT account_id, process_date, spend AS spend_30d, txn_count_30d, recency_days,
    CASE WHEN txn_count_30d > 0
         THEN sign(cents) * ((2 * abs(cents) + txn_count_30d) // (2 * txn_count_30d::HUGEINT)) / 100
         ELSE 0 END::DOUBLE AS spend_per_txn_30d,
    coalesce(recency_days > 30, false)::INT AS recency_days_is_inactive_30d,
    coalesce(spend_per_txn_30d > 35000 AND recency_days > 30
             OR spend_per_txn_30d > 40000 AND txn_count_30d <= 2, false)::INT AS behavioral_stress_flag
FROM (
    SELECT *, CASE WHEN isfinite(spend_30d) THEN spend_30d END AS spend,
        (try_cast(spend::VARCHAR AS DECIMAL(34, 2)) * 100)::HUGEINT AS cents
    FROM gold_snapshots
)

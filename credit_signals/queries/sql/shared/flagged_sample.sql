-- The development sample with its stress flag, and whether all model inputs are usable.
SELECT *,
    coalesce(isfinite(spend_per_txn_30d) AND (spend_per_txn_30d > 35000 AND recency_days_is_inactive_30d = 1
        OR spend_per_txn_30d > 40000 AND txn_count_30d <= 2), false)::INT AS behavioral_stress_flag,
    coalesce(isfinite(spend_per_txn_30d + txn_count_30d + recency_days_is_inactive_30d), false) AS usable
FROM labelled_features

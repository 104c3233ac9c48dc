SELECT account_id, spend_30d, txn_count_30d, spend_per_txn_30d, recency_days_is_inactive_30d,
    behavioral_stress_flag
FROM ${flagged_sample}

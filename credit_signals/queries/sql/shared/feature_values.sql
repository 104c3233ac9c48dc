-- The development sample with one row per account and feature; non-finite values are null.
SELECT account_id, process_date, observed_default_flag, usable, feature,
    CASE WHEN isfinite(raw) THEN raw END AS value
FROM (
    SELECT *,
        unnest(['spend_30d', 'spend_per_txn_30d', 'txn_count_30d', 'recency_days_is_inactive_30d',
                'behavioral_stress_flag']) AS feature,
        unnest([spend_30d, spend_per_txn_30d, txn_count_30d, recency_days_is_inactive_30d,
                behavioral_stress_flag]::DOUBLE[]) AS raw
    FROM ${flagged_sample}
)

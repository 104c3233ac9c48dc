SELECT account_id, spend_30d, txn_count_30d, spend_per_txn_30d, recency_days_is_inactive_30d
FROM ${gold_features}
WHERE process_date = '2023-12-31'
  AND (SELECT bool_and(passed) FROM ${feature_quality_report} WHERE process_date = '2023-12-31')

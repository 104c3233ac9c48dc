SELECT account_id, process_date, spend_30d, txn_count_30d, recency_days,
    min(process_date) OVER (PARTITION BY account_id) AS first_process_date
FROM ${gold_features} WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY process_date DESC, txn_count_30d DESC NULLS LAST, spend_30d DESC NULLS LAST, recency_days NULLS LAST
) = 1

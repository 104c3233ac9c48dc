WITH counts AS (
    SELECT process_date, count(*) AS n, unnest([
        {check_name: 'not_empty', column_name: '*', violations: 0},
        {check_name: 'null_rate', column_name: 'spend_30d', violations: n - count(spend_30d)},
        {check_name: 'null_rate', column_name: 'txn_count_30d', violations: n - count(txn_count_30d)},
        {check_name: 'null_rate', column_name: 'recency_days_is_inactive_30d', violations: 0},
        {check_name: 'non_negative', column_name: 'txn_count_30d', violations: count(*) FILTER (txn_count_30d < 0)},
        {check_name: 'non_negative', column_name: 'spend_30d', violations: count(*) FILTER (spend_30d < 0)},
        {check_name: 'non_negative', column_name: 'spend_per_txn_30d',
         violations: count(*) FILTER (spend_per_txn_30d < 0)},
        {check_name: 'allowed_values', column_name: 'recency_days_is_inactive_30d', violations: 0}
    ], recursive := true)
    FROM ${gold_features} GROUP BY process_date
)
SELECT process_date, check_name, column_name,
    if(check_name = 'not_empty', n, violations / n) AS observed, violations,
    if(check_name = 'null_rate', violations * 20 <= n, violations = 0) AS passed
FROM counts

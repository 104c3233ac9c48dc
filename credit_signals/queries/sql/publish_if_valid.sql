WITH attempts AS (
    SELECT process_date, count(*) AS n,
        CASE WHEN (n - count(spend_30d)) * 20 > n THEN ['null_rate', 'spend_30d']
             WHEN (n - count(txn_count_30d)) * 20 > n THEN ['null_rate', 'txn_count_30d']
             WHEN min(txn_count_30d) < 0 THEN ['non_negative', 'txn_count_30d']
             WHEN min(spend_30d) < 0 THEN ['non_negative', 'spend_30d'] END AS failure
    FROM ${gold_features} GROUP BY process_date
)
SELECT attempt.process_date, attempt.failure IS NULL AS published,
    attempt.failure[1] AS failed_check, attempt.failure[2] AS failed_column,
    live.process_date AS live_date, coalesce(live.n, 0) AS live_rows
FROM attempts AS attempt
ASOF LEFT JOIN (FROM attempts WHERE failure IS NULL) AS live ON attempt.process_date >= live.process_date

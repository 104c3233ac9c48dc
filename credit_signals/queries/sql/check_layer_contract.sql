SELECT layer, process_date, count(*) AS row_count, 0 AS missing_columns,
    count(*) - count(account_id) AS null_accounts,
    count(account_id) - count(DISTINCT account_id) AS surplus_rows,
    count(*) FILTER (lowest < 0) AS negative_money_rows,
    null_accounts + surplus_rows + negative_money_rows = 0 AS passed
FROM (
    SELECT 'gold' AS layer, process_date, account_id,
        least(spend_30d, avg_amount_30d, spend_volatility_30d) AS lowest
    FROM gold_snapshots
    UNION ALL
    SELECT 'training', process_date, account_id, least(spend_30d, spend_per_txn_30d) FROM labelled_features
)
GROUP BY layer, process_date

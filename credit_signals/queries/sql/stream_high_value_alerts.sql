WITH baselines AS (
    SELECT account_id, process_date AS baseline_date, avg_amount_30d AS baseline_amount
    FROM gold_snapshots WHERE isfinite(avg_amount_30d) AND avg_amount_30d > 0
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY process_date DESC, avg_amount_30d DESC) = 1
)
SELECT transaction_id, account_id, event_timestamp, amount, baseline_date, baseline_amount
FROM ${clean_transactions} JOIN baselines USING (account_id)
WHERE amount::DOUBLE >= 2 * baseline_amount

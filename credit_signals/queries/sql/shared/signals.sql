-- The gold signals per process date and account of a table called txns.
SELECT process_date, account_id,
    sum(amount)::DOUBLE AS spend_30d,
    count(*) AS txn_count_30d,
    sum(amount)::DOUBLE / count(*) AS avg_amount_30d,
    stddev_samp(amount::DOUBLE) AS spend_volatility_30d,
    count(DISTINCT merchant_id) AS merchant_diversity_30d,
    (process_date - max(event_date))::INT AS recency_days,
    (count(*) <= 2)::INT AS low_activity_flag_30d,
    avg((account_id IS NOT NULL AND amount::DECIMAL(38, 2) * n >= 2 * total)::INT) AS high_value_txn_ratio_30d
FROM (
    SELECT *, count(*) OVER account AS n, sum(amount) OVER account AS total
    FROM txns WINDOW account AS (PARTITION BY process_date, account_id)
)
GROUP BY process_date, account_id

SELECT account_id, sum(amount)::DOUBLE AS spend_30d, count(*) AS txn_count_30d,
    stddev_samp(amount::DOUBLE) AS spend_volatility_30d, count(DISTINCT merchant_id) AS merchant_diversity_30d,
    (DATE '2024-03-31' - max(event_date))::INT AS recency_days,
    (count(*) <= 2 AND sum(amount) >= 40000.005 * count(*))::INT AS behavioral_stress_flag
FROM ${march_silver} GROUP BY account_id

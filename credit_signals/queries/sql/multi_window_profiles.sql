WITH windows AS (
    SELECT account_id, window_days,
        coalesce(sum(amount) FILTER (age <= window_days), 0)::DOUBLE AS spend,
        count(*) FILTER (age <= window_days) AS txn_count,
        count(DISTINCT merchant_id) FILTER (age <= window_days) AS merchant_diversity,
        stddev_samp(amount::DOUBLE) FILTER (age <= window_days) AS spend_volatility,
        spend / (window_days + 1) / (sum(amount)::DOUBLE / 91) AS spend_pace
    FROM (
        SELECT *, DATE '2024-03-31' - event_date AS age, unnest([7, 30, 90]) AS window_days
        FROM ${clean_transactions}
    )
    WHERE age BETWEEN 0 AND 90 GROUP BY account_id, window_days
)
SELECT * FROM windows

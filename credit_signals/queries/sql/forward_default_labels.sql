SELECT process_date, account_id,
    (min(default_date) FILTER (default_date > process_date) - process_date)::INT AS days_to_default,
    coalesce(days_to_default <= 183, false)::INT AS default_6m,
    coalesce(days_to_default <= 365, false)::INT AS default_12m,
    coalesce(min(default_date) <= process_date, false)::INT AS prior_default
FROM gold_snapshots
LEFT JOIN (FROM default_events WHERE epoch_us(reported_at) < epoch_us(TIMESTAMP '2025-03-01')) USING (account_id)
WHERE account_id IS NOT NULL GROUP BY process_date, account_id

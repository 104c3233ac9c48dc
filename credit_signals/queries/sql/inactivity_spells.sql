SELECT account_id, event_date AS last_active_date, lead(event_date) OVER in_order AS resumed_date,
    (coalesce(resumed_date, DATE '2024-03-31') - event_date)::INT AS gap_days,
    (lead(sum(amount)) OVER in_order)::DOUBLE AS resumed_spend
FROM ${clean_transactions} WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
GROUP BY account_id, event_date
WINDOW in_order AS (PARTITION BY account_id ORDER BY event_date)
QUALIFY gap_days > 30

SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp", ingested_at,
    event_timestamp, event_date, hour(event_timestamp)::INT AS event_hour,
    coalesce(isodow(event_date) >= 6, false) AS is_weekend
FROM ${judged_bronze}

SELECT transaction_id, account_id, money AS amount, merchant_id, transaction_type, "timestamp", ingested_at,
    event_timestamp, event_date, hour(event_timestamp)::INT AS event_hour, isodow(event_date) >= 6 AS is_weekend
FROM ${judged_bronze} WHERE reason IS NULL

SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp", ingested_at, reason
FROM ${judged_bronze} WHERE reason IS NOT NULL

SELECT transaction_id, count(*) AS row_count,
    count(DISTINCT (account_id, amount, merchant_id, transaction_type, "timestamp")) AS event_count,
    count(DISTINCT account_id) AS account_count,
    make_timestamp(min(epoch_us(ingested_at))) AS first_ingested_at,
    make_timestamp(max(epoch_us(ingested_at))) AS last_ingested_at
FROM bronze_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING event_count > 1

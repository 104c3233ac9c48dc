-- Every bronze row, typed, with the reason for which silver rejects it, if any.
WITH events AS (SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM bronze_transactions)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER copies > 1 THEN 'replay' END) AS reason
FROM ${typed_events}
WINDOW copies AS (
    PARTITION BY transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp" ORDER BY ingested_at
)

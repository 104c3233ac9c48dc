SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp", _corrupt_record,
    TIMESTAMP '2024-05-01' AS ingested_at
FROM ${decoded_messages}

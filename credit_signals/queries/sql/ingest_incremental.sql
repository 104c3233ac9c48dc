SELECT topic_partition, topic_offset, transaction_id, account_id, amount, merchant_id, transaction_type,
    "timestamp", _corrupt_record
FROM ${decoded_messages}

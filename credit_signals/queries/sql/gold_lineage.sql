WITH sources AS (
    SELECT *, true AS landed FROM bronze_transactions
    UNION ALL BY NAME
    SELECT *, false AS landed FROM ${decoded_messages}
), events AS (
    SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp",
        count(*) FILTER (landed) AS bronze_copies, count(*) FILTER (NOT landed) AS topic_copies,
        min(ingested_at) AS first_ingested_at,
        min([epoch_us(broker_time), topic_partition, topic_offset]) FILTER (NOT landed) AS message
    FROM sources GROUP BY ALL
)
SELECT account_id, transaction_id, event_timestamp, money AS amount, bronze_copies, topic_copies, first_ingested_at,
    message[2] AS topic_partition, message[3] AS topic_offset, (sum(money) OVER account)::DOUBLE AS spend_30d,
    (count(*) OVER account <= 2 AND sum(money) OVER account > 40000 * count(*) OVER account)::INT
        AS behavioral_stress_flag
FROM ${typed_events}
WHERE fault IS NULL AND event_date BETWEEN '2024-03-31' AND '2024-04-30'
WINDOW account AS (PARTITION BY account_id)

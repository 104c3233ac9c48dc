-- The rows of a table called events, with their instant, their amount in cents and their first fault.
SELECT events.*, event_timestamp, event_timestamp::DATE AS event_date,
    try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money,
    CASE WHEN transaction_id IS NULL OR account_id IS NULL THEN 'missing_id'
         WHEN event_timestamp IS NULL THEN 'bad_time'
         WHEN money IS NULL OR money <= 0 THEN 'bad_amount' END AS fault
FROM events LEFT JOIN ${iso_instants} ON text = "timestamp"

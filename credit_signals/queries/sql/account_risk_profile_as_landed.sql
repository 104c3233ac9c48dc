WITH txns AS (
    SELECT account_id, money AS amount, merchant_id, event_date, DATE '2024-03-31' AS process_date
    FROM ${judged_bronze} WHERE money > 0 AND event_date BETWEEN '2024-03-01' AND '2024-03-31'
)
SELECT * EXCLUDE (process_date) FROM ${signals}

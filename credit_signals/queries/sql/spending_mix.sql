WITH txns AS (FROM ${channelled_silver} WHERE event_month = '2024-03'),
peaks AS (
    SELECT account_id, first(event_hour ORDER BY n DESC, event_hour) AS peak_hour
    FROM (SELECT account_id, event_hour, count(*) AS n FROM txns GROUP BY ALL) GROUP BY account_id
)
SELECT account_id, sum(amount)::DOUBLE AS spend_30d,
    sum(if(channel = 'UPI', amount, 0))::DOUBLE / spend_30d AS upi_share,
    sum(if(channel = 'CARD', amount, 0))::DOUBLE / spend_30d AS card_share,
    sum(if(channel = 'NETBANKING', amount, 0))::DOUBLE / spend_30d AS netbanking_share,
    sum(if(channel = 'ATM', amount, 0))::DOUBLE / spend_30d AS atm_share,
    sum(if(channel = 'OTHER', amount, 0))::DOUBLE / spend_30d AS other_share,
    sum(if(is_weekend, amount, 0))::DOUBLE / spend_30d AS weekend_share,
    peak_hour
FROM txns JOIN peaks USING (account_id) GROUP BY account_id, peak_hour

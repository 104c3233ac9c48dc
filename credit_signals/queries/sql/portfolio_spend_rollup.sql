SELECT coalesce(event_month, 'ALL') AS event_month, coalesce(channel, 'ALL') AS channel,
    coalesce(day_kind, 'ALL') AS day_kind, txn_count, spend, account_count
FROM (
    SELECT event_month, channel, day_kind, count(*) AS txn_count, sum(amount)::DOUBLE AS spend,
        count(DISTINCT account_id) AS account_count
    FROM (SELECT *, if(is_weekend, 'weekend', 'weekday') AS day_kind FROM ${channelled_silver})
    GROUP BY ROLLUP (event_month, channel, day_kind)
)
WHERE txn_count > 0

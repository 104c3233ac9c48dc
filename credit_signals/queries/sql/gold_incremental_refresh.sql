WITH silver AS ${clean_transactions},
old AS (
    SELECT account_id, sum(amount) AS spend, count(*) AS n FROM silver
    WHERE event_date BETWEEN '2024-02-29' AND '2024-03-30' AND ingested_at < '2024-03-31' GROUP BY ALL
), new AS (
    SELECT account_id, sum(amount) AS spend, count(*) AS n FROM silver
    WHERE event_date BETWEEN '2024-03-01' AND '2024-03-31' AND ingested_at < '2024-04-01' GROUP BY ALL
)
SELECT account_id,
    CASE WHEN old.n IS NULL THEN 'insert' WHEN new.n IS NULL THEN 'delete'
         WHEN old.n = new.n AND old.spend = new.spend THEN 'same' ELSE 'update' END AS change_type,
    old.spend::DOUBLE AS old_spend, old.n AS old_count, new.spend::DOUBLE AS new_spend, new.n AS new_count
FROM old FULL JOIN new USING (account_id)

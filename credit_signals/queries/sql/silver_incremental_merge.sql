SELECT event_date,
    count(*) FILTER (reason IS NULL AND ingested_at < '2024-04-01') AS rows_before,
    count(*) FILTER (reason IS NULL AND ingested_at >= '2024-04-01') AS rows_inserted,
    count(*) FILTER (reason = 'replay' AND ingested_at >= '2024-04-01') AS rows_skipped,
    (sum(money) FILTER (reason IS NULL))::DOUBLE AS spend_after
FROM ${judged_bronze} WHERE fault IS NULL GROUP BY event_date

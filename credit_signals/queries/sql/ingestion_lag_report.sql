WITH lags AS (
    SELECT event_date, (micros - (micros % 1000000 + 1000000) % 1000000) // 1000000 AS lag
    FROM (SELECT event_date, epoch_us(ingested_at) - epoch_us(event_timestamp) AS micros FROM ${clean_transactions})
), dates AS (
    SELECT event_date, count(*) AS n, count(*) FILTER (lag > 86400) AS late_count, list(lag ORDER BY lag) AS sorted
    FROM lags GROUP BY event_date
)
SELECT event_date, n AS txn_count, late_count, sorted[(50 * n + 99) // 100] AS median_lag,
    sorted[(95 * n + 99) // 100] AS p95_lag, sorted[(99 * n + 99) // 100] AS p99_lag, sorted[n] AS max_lag
FROM dates

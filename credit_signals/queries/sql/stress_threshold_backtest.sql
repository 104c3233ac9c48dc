WITH grid AS (
    SELECT i AS rule, (25000 + i // 15 * 5000)::INT AS inactive_ticket,
        (30000 + i // 3 % 5 * 5000)::INT AS sparse_ticket, (1 + i % 3)::INT AS max_txns
    FROM range(75) AS numbers(i)
), tested AS (
    SELECT grid.*, observed_default_flag AS label,
        coalesce(isfinite(spend_per_txn_30d) AND (
            recency_days_is_inactive_30d = 1 AND spend_per_txn_30d > inactive_ticket
            OR txn_count_30d <= max_txns AND spend_per_txn_30d > sparse_ticket), false) AS hit
    FROM grid LEFT JOIN (
        SELECT *, unnest(range(75)) AS rule FROM labelled_features WHERE observed_default_flag IN (0, 1)
    ) USING (rule)
)
SELECT inactive_ticket, sparse_ticket, max_txns,
    count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND label = 1) AS flagged_defaults,
    avg(label) FILTER (hit) AS hit_rate, avg(hit::INT) FILTER (label = 1) AS capture_rate,
    avg(label) FILTER (NOT hit) AS unflagged_default_rate
FROM tested GROUP BY ALL

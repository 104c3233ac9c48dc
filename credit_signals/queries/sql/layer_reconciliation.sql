SELECT ingested_at::DATE AS load_date, count(*) AS bronze_rows, count(fault) AS rejected_rows,
    count(*) FILTER (reason = 'replay') AS replayed_rows,
    count(*) FILTER (reason IS NULL AND NOT inside) AS outside_rows,
    count(*) FILTER (reason IS NULL AND inside) AS window_rows,
    coalesce(sum(money) FILTER (reason IS NULL AND inside), 0)::DOUBLE AS window_spend
FROM (SELECT *, event_date BETWEEN '2024-03-01' AND '2024-03-31' AS inside FROM ${judged_bronze})
GROUP BY load_date

WITH windows AS (
    SELECT process_date, account_id,
        count(*) FILTER (ingested_at::DATE <= process_date) AS old_count,
        coalesce(sum(amount) FILTER (ingested_at::DATE <= process_date), 0) AS old_sum,
        count(*) AS new_count, sum(amount) AS new_sum
    FROM (SELECT *, event_date + unnest(range(31))::INT AS process_date FROM ${clean_transactions})
    WHERE process_date BETWEEN '2024-03-01' AND '2024-03-31' GROUP BY ALL
)
SELECT process_date, account_id,
    old_count, old_sum::DOUBLE AS old_spend,
    (old_count IN (1, 2) AND old_sum >= 40000.005 * old_count)::INT AS old_stress,
    new_count, new_sum::DOUBLE AS new_spend,
    (new_count IN (1, 2) AND new_sum >= 40000.005 * new_count)::INT AS new_stress
FROM windows WHERE new_count > old_count

WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY process_date)
        - row_number() OVER (PARTITION BY account_id, behavioral_stress_flag ORDER BY process_date) AS stretch
    FROM ${daily_stress}
)
SELECT account_id, min(process_date) AS valid_from,
    lead(min(process_date)) OVER (PARTITION BY account_id ORDER BY min(process_date)) AS valid_to,
    behavioral_stress_flag, count(*) AS snapshots
FROM numbered GROUP BY account_id, behavioral_stress_flag, stretch

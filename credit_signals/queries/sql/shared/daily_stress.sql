-- Whether any of an account's gold rows on a date is stressed.
SELECT account_id, process_date, max(behavioral_stress_flag) AS behavioral_stress_flag
FROM ${gold_features} WHERE account_id IS NOT NULL GROUP BY ALL

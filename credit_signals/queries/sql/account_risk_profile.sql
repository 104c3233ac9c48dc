WITH txns AS (SELECT *, DATE '2024-03-31' AS process_date FROM ${march_silver})
SELECT * EXCLUDE (process_date) FROM ${signals}

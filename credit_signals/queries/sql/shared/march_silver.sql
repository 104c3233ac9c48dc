-- Clean silver in the gold window of 2024-03-31.
SELECT * FROM ${clean_transactions} WHERE event_date BETWEEN '2024-03-01' AND '2024-03-31'

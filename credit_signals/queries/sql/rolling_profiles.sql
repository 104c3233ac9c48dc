WITH txns AS (
    FROM (SELECT *, event_date + unnest(range(31))::INT AS process_date FROM ${clean_transactions})
    WHERE process_date BETWEEN '2024-03-01' AND '2024-03-31'
)
SELECT * FROM ${signals}

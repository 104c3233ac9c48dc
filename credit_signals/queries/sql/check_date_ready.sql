SELECT day AS process_date,
    (SELECT count(*) FROM gold_snapshots WHERE process_date = day) AS gold_rows,
    EXISTS (FROM gold_snapshots WHERE process_date = day) AS ready,
    (SELECT max(process_date) FROM gold_snapshots WHERE process_date <= day) AS last_ready_date
FROM (SELECT DATE '2023-12-01' + unnest(range(32))::INT AS day)

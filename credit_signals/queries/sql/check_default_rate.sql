SELECT process_date, count(*) FILTER (observed_default_flag IN (0, 1)) AS labelled,
    count(*) - labelled AS unlabelled, count(*) FILTER (observed_default_flag = 1) AS defaults,
    defaults / nullif(labelled, 0) AS default_rate,
    labelled > 0 AND 100 * defaults BETWEEN 2 * labelled AND 15 * labelled AS passed
FROM labelled_features GROUP BY process_date

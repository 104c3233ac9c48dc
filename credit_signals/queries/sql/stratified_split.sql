WITH numbered AS (
    SELECT account_id, observed_default_flag,
        row_number() OVER (PARTITION BY observed_default_flag ORDER BY md5('split:42:' || account_id), account_id)
            AS place,
        count(*) OVER () AS n, sum(observed_default_flag) OVER () AS defaults,
        (3 * n + 9) // 10 AS test_rows, (2 * test_rows * defaults + n) // (2 * n) AS test_defaults
    FROM ${flagged_sample} WHERE usable AND observed_default_flag IN (0, 1)
)
SELECT account_id, observed_default_flag,
    if(place <= if(observed_default_flag = 1, test_defaults, test_rows - test_defaults), 'test', 'train') AS split
FROM numbered

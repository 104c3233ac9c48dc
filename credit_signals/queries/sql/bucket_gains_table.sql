WITH scores AS ${labelled_scores},
buckets AS (
    SELECT score_date, model_version, bucket, count(*) AS row_count, sum(y_true)::BIGINT AS defaults,
        avg(y_true) AS default_rate, avg(y_score) AS mean_pd
    FROM ${deciles} WHERE bucket IS NOT NULL GROUP BY ALL
)
SELECT *, default_rate * sum(row_count) OVER run / nullif(sum(defaults) OVER run, 0) AS lift,
    sum(defaults) OVER (run ORDER BY bucket DESC) / nullif(sum(defaults) OVER run, 0) AS captured_share
FROM buckets WINDOW run AS (PARTITION BY score_date, model_version)

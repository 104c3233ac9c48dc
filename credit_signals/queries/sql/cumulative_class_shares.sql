SELECT *,
    sum(defaults) OVER (run ORDER BY y_score DESC) / nullif(sum(defaults) OVER run, 0) AS cum_defaults,
    sum(non_defaults) OVER (run ORDER BY y_score DESC) / nullif(sum(non_defaults) OVER run, 0) AS cum_non_defaults
FROM (
    SELECT score_date, model_version, y_score, sum(y_true)::BIGINT AS defaults,
        sum(1 - y_true)::BIGINT AS non_defaults
    FROM ${labelled_scores} GROUP BY ALL
)
WINDOW run AS (PARTITION BY score_date, model_version)

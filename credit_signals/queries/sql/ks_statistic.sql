WITH points AS (
    SELECT *, (sum(defaults + non_defaults) OVER run)::BIGINT AS row_count,
        abs(sum(defaults) OVER (run ORDER BY y_score DESC) * sum(non_defaults) OVER run
            - sum(non_defaults) OVER (run ORDER BY y_score DESC) * sum(defaults) OVER run) AS exact_gap,
        abs(cum_defaults - cum_non_defaults) AS ks
    FROM ${cumulative_class_shares} WINDOW run AS (PARTITION BY score_date, model_version)
)
SELECT score_date, model_version, row_count, ks, if(ks IS NULL, NULL, y_score) AS ks_score,
    if(ks IS NULL, NULL, cum_defaults) AS cum_defaults, if(ks IS NULL, NULL, cum_non_defaults) AS cum_non_defaults
FROM points
QUALIFY row_number() OVER (PARTITION BY score_date, model_version ORDER BY exact_gap DESC, y_score DESC) = 1

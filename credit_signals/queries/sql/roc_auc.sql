WITH placed AS (
    SELECT score_date, model_version, y_true, if(
        y_true = 1,
        (sum(1 - y_true) OVER (run ORDER BY y_score) - sum(1 - y_true) OVER tie / 2) / sum(1 - y_true) OVER run,
        (sum(y_true) OVER (run ORDER BY y_score DESC) - sum(y_true) OVER tie / 2) / sum(y_true) OVER run
    ) AS share
    FROM ${labelled_scores}
    WINDOW run AS (PARTITION BY score_date, model_version), tie AS (PARTITION BY score_date, model_version, y_score)
)
SELECT score_date, model_version, sum(y_true)::BIGINT AS defaults, sum(1 - y_true)::BIGINT AS non_defaults,
    avg(placement) FILTER (y_true = 1) AS auc,
    sqrt(var_samp(placement) FILTER (y_true = 1) / defaults
         + var_samp(placement) FILTER (y_true = 0) / non_defaults) AS std_error
FROM (SELECT *, CASE WHEN isfinite(share) THEN share END AS placement FROM placed)
GROUP BY score_date, model_version

WITH judged AS (
    SELECT model_version AS segment, log_odds AS y_score, observed_default_flag AS y_true
    FROM ${scored_sample} WHERE usable AND observed_default_flag IN (0, 1)
), metrics AS (
    FROM (SELECT DISTINCT model_version FROM model_coefficients) LEFT JOIN ${separation} ON segment = model_version
)
SELECT model_version, feature AS check_name, coefficient AS observed,
    if(feature IN ('intercept', 'txn_count_30d'), coefficient < 0, coefficient > 0) AS passed
FROM ${model_terms}
UNION ALL SELECT model_version, 'auc', auc, coalesce(auc BETWEEN 0.6 AND 0.9, false) FROM metrics
UNION ALL SELECT model_version, 'ks', ks, coalesce(ks BETWEEN 0.2 AND 0.8, false) FROM metrics

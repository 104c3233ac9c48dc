-- The development sample under every stored model.
WITH models AS (
    SELECT model_version, map(list(feature), list(coefficient)) AS weight FROM ${model_terms} GROUP BY ALL
)
SELECT *,
    CASE WHEN usable THEN weight['intercept']
        + weight['spend_per_txn_30d'] * spend_per_txn_30d
        + weight['txn_count_30d'] * txn_count_30d
        + weight['recency_days_is_inactive_30d'] * recency_days_is_inactive_30d
        + weight['behavioral_stress_flag'] * behavioral_stress_flag END AS log_odds,
    1 / (1 + exp(-log_odds)) AS y_score
FROM (SELECT *, unnest((SELECT list(model_version) FROM models)) AS model_version FROM ${flagged_sample})
JOIN models USING (model_version)

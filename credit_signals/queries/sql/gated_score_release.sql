WITH models AS (
    FROM (SELECT model_version, map(list(feature), list(coefficient)) AS weight FROM ${model_terms} GROUP BY ALL)
    JOIN (
        SELECT model_version, (count(*) FILTER (NOT passed))::INT AS sanity_failures
        FROM ${check_model_sanity} GROUP BY model_version
    ) USING (model_version)
), candidates AS (
    SELECT process_date, unnest((SELECT list(model_version) FROM models)) AS model_version
    FROM ${feature_quality_report} GROUP BY process_date HAVING bool_and(passed)
), portfolio AS (
    FROM ${gold_features} WHERE account_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY process_date, account_id) = 1
        AND spend_per_txn_30d IS NOT NULL AND txn_count_30d IS NOT NULL
), scored AS (
    SELECT *, 1 / (1 + exp(-(weight['intercept']
        + weight['spend_per_txn_30d'] * spend_per_txn_30d
        + weight['txn_count_30d'] * txn_count_30d
        + weight['recency_days_is_inactive_30d'] * recency_days_is_inactive_30d
        + weight['behavioral_stress_flag'] * behavioral_stress_flag))) AS pd
    FROM candidates JOIN models USING (model_version) LEFT JOIN portfolio USING (process_date)
), figures AS (
    SELECT process_date, model_version, count(account_id) AS accounts, sanity_failures, avg(pd) AS mean_pd,
        avg(pd) FILTER (behavioral_stress_flag = 1) AS stressed_mean_pd,
        avg(pd) FILTER (behavioral_stress_flag = 0) AS unstressed_mean_pd,
        count(*) FILTER (pd BETWEEN 0 AND 1) AS valid, max(pd) > min(pd) AS varies
    FROM scored GROUP BY ALL
)
SELECT process_date, model_version,
    CASE WHEN sanity_failures > 0 THEN 'implausible_model'
         WHEN valid < accounts THEN 'invalid_scores'
         WHEN (varies AND mean_pd BETWEEN 0.02 AND 0.15) IS NOT TRUE THEN 'distribution'
         WHEN (stressed_mean_pd > unstressed_mean_pd) IS NOT TRUE THEN 'risk_ordering'
         ELSE 'released' END AS status,
    accounts, sanity_failures, mean_pd, stressed_mean_pd, unstressed_mean_pd,
    if(status = 'released', accounts, 0) AS released_rows
FROM figures

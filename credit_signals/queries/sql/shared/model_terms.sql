-- Every stored model's coefficient for each of the five terms.
SELECT model_version, feature, coalesce(CASE WHEN isfinite(coefficient) THEN coefficient END, 0) AS coefficient
FROM (
    SELECT model_version, unnest(['intercept', 'spend_per_txn_30d', 'txn_count_30d',
                                  'recency_days_is_inactive_30d', 'behavioral_stress_flag']) AS feature
    FROM (SELECT DISTINCT model_version FROM model_coefficients)
) LEFT JOIN model_coefficients USING (model_version, feature)

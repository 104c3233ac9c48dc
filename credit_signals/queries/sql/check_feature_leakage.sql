WITH judged AS (
    SELECT feature AS segment, value AS y_score, observed_default_flag AS y_true
    FROM ${feature_values} WHERE value IS NOT NULL AND observed_default_flag IN (0, 1)
), features AS (
    SELECT unnest(['spend_30d', 'spend_per_txn_30d', 'txn_count_30d', 'recency_days_is_inactive_30d',
                   'behavioral_stress_flag']) AS segment
)
SELECT segment AS feature, count(y_score) AS row_count, auc,
    CASE WHEN min(y_score) < max(y_score) AND min(y_true) < max(y_true) THEN corr(y_score, y_true) END
        AS correlation,
    coalesce(auc > 0.9 OR auc < 0.1, false) AS suspect
FROM features LEFT JOIN judged USING (segment) LEFT JOIN ${separation} USING (segment)
GROUP BY segment, auc

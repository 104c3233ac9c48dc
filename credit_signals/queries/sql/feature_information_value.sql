WITH binned AS (
    SELECT feature, observed_default_flag AS label,
        if(value IS NULL, -1, 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                              // greatest(count(value) OVER (PARTITION BY feature), 1))::INT AS bin
    FROM ${feature_values} WHERE observed_default_flag IN (0, 1) AND feature <> 'behavioral_stress_flag'
), shares AS (
    SELECT *, (defaults + 0.5) / sum(defaults + 0.5) OVER (PARTITION BY feature) AS bad,
        (non_defaults + 0.5) / sum(non_defaults + 0.5) OVER (PARTITION BY feature) AS good
    FROM (
        SELECT feature, bin, sum(label)::BIGINT AS defaults, sum(1 - label)::BIGINT AS non_defaults
        FROM binned GROUP BY ALL
    )
)
SELECT feature, bin, defaults, non_defaults, ln(good / bad) AS woe,
    sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
FROM shares

WITH centred AS (
    SELECT account_id, feature,
        if(min(value) OVER whole = max(value) OVER whole, 0, value - avg(value) OVER whole) AS excess
    FROM ${feature_values} WHERE usable WINDOW whole AS (PARTITION BY feature)
)
SELECT account_id, model_version,
    (row_number() OVER (PARTITION BY account_id, model_version ORDER BY coefficient * excess DESC, feature))::INT
        AS reason_rank,
    feature, coefficient * excess AS contribution
FROM centred JOIN ${model_terms} USING (feature)
WHERE coefficient * excess > 0 QUALIFY reason_rank <= 2

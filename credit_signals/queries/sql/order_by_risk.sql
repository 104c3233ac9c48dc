SELECT *,
    row_number() OVER (PARTITION BY score_date, model_version ORDER BY y_score DESC, account_id) AS risk_position,
    cume_dist() OVER (PARTITION BY score_date, model_version ORDER BY y_score DESC) AS share_at_or_above
FROM ${account_scores}

SELECT score_date, model_version, risk_position::INT AS risk_position, account_id, y_score,
    lag(y_score) OVER (PARTITION BY model_version, account_id ORDER BY score_date) AS previous_score
FROM ${order_by_risk} QUALIFY risk_position <= 20

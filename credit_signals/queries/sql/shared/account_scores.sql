-- Each account's highest valid score in each run.
SELECT score_date, model_version, account_id, max(y_score) AS y_score FROM ${valid_scores} GROUP BY ALL

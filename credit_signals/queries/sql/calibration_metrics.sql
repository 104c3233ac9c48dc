SELECT score_date, model_version, count(*) AS row_count, sum(y_true)::BIGINT AS defaults,
    sum(y_score) AS expected_defaults, defaults / nullif(expected_defaults, 0) AS observed_to_expected,
    avg((y_score - y_true) ^ 2) AS brier,
    avg(-ln(greatest(if(y_true = 1, y_score, 1 - y_score), 1e-15))) AS log_loss
FROM ${labelled_scores} GROUP BY score_date, model_version

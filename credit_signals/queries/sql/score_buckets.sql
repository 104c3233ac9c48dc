WITH scores AS ${valid_scores}
SELECT score_date, model_version, account_id, y_score, bucket, lower_edge, upper_edge FROM ${deciles}

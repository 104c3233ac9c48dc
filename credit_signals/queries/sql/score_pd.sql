SELECT account_id, model_version, y_score FROM ${scored_sample}

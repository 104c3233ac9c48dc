-- Delivered scores that are probabilities.
SELECT * FROM pd_scores WHERE y_score BETWEEN 0 AND 1 AND NOT isnan(y_score)

-- Valid scores with a known outcome.
SELECT * FROM ${valid_scores} WHERE y_true IN (0, 1)

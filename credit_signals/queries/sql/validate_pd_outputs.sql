SELECT *, violations = 0 AS passed
FROM (
    SELECT score_date, model_version,
        unnest(['pd', 'y_score', 'y_score', 'y_score', 'y_score', 'y_score']) AS column_name,
        unnest(['present', 'present', 'missing', 'finite', 'floor', 'ceiling']) AS check_name,
        unnest([
            -1,
            0,
            count(*) FILTER (y_score IS NULL OR isnan(y_score)),
            count(*) FILTER (y_score IS NULL OR NOT isfinite(y_score)),
            count(*) FILTER (y_score < 0),
            count(*) FILTER (y_score > 1 AND NOT isnan(y_score))
        ]) AS violations
    FROM pd_scores GROUP BY score_date, model_version
)

SELECT score_date, model_version, count(pd) AS valid_rows, count(*) - count(pd) AS invalid_rows,
    min(pd) AS min_pd, max(pd) AS max_pd, avg(pd) AS mean_pd, var_samp(pd) AS variance_pd,
    coalesce(mean_pd BETWEEN 0.02 AND 0.15 AND max_pd > min_pd, false) AS passed
FROM (SELECT *, CASE WHEN y_score BETWEEN 0 AND 1 AND NOT isnan(y_score) THEN y_score END AS pd FROM pd_scores)
GROUP BY score_date, model_version

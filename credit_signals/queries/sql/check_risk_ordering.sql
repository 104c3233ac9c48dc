SELECT model_version, process_date,
    count(*) FILTER (behavioral_stress_flag = 1) AS stressed,
    count(*) FILTER (behavioral_stress_flag = 0) AS unstressed,
    avg(y_score) FILTER (behavioral_stress_flag = 1) AS stressed_mean_pd,
    avg(y_score) FILTER (behavioral_stress_flag = 0) AS unstressed_mean_pd,
    coalesce(stressed_mean_pd > unstressed_mean_pd AND min(y_score) < max(y_score), false) AS passed
FROM ${scored_sample} WHERE usable GROUP BY model_version, process_date

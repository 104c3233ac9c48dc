WITH scores AS ${valid_scores},
pairs AS (
    SELECT score_date, model_version, lag(score_date) OVER in_order AS previous_date,
        count(*) AS row_count, lag(count(*)) OVER in_order AS previous_rows,
        avg(y_score) AS mean_pd, lag(avg(y_score)) OVER in_order AS previous_mean_pd
    FROM scores GROUP BY score_date, model_version
    WINDOW in_order AS (PARTITION BY model_version ORDER BY score_date)
    QUALIFY previous_date IS NOT NULL
), counts AS (
    SELECT score_date, model_version, y_score, count(*) AS n FROM scores GROUP BY ALL
), gaps AS (
    SELECT pairs.*, abs(
        sum(if(counts.score_date = pairs.score_date, n, 0)) OVER so_far / row_count
        - sum(if(counts.score_date = previous_date, n, 0)) OVER so_far / previous_rows) AS gap
    FROM pairs JOIN counts
        ON counts.model_version = pairs.model_version AND counts.score_date IN (pairs.score_date, previous_date)
    WINDOW so_far AS (PARTITION BY pairs.score_date, pairs.model_version ORDER BY y_score)
)
SELECT * EXCLUDE (gap), max(gap) AS distribution_gap FROM gaps GROUP BY ALL

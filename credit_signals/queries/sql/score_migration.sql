WITH pairs AS (
    SELECT model_version, score_date AS from_date,
        lead(score_date) OVER (PARTITION BY model_version ORDER BY score_date) AS to_date
    FROM pd_scores GROUP BY model_version, score_date QUALIFY to_date IS NOT NULL
), graded AS (
    SELECT *, CASE WHEN y_score <= 0.02 THEN 1 WHEN y_score <= 0.05 THEN 2 WHEN y_score <= 0.15 THEN 3 ELSE 4 END
        AS grade
    FROM ${account_scores} JOIN pairs USING (model_version)
), moves AS (
    SELECT model_version, from_date, coalesce(before.grade, 0) AS from_grade, coalesce(after.grade, 0) AS to_grade,
        to_date, count(*) AS accounts
    FROM (FROM graded WHERE score_date = from_date) AS before
    FULL JOIN (FROM graded WHERE score_date = to_date) AS after
        USING (model_version, from_date, to_date, account_id)
    GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY model_version, from_date, from_grade) AS from_share FROM moves

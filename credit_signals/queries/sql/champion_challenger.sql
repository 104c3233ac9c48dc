WITH common AS (
    SELECT score_date, account_id, max(y_true) AS y_true,
        max(y_score) FILTER (model_version = 'champion') AS champion,
        max(y_score) FILTER (model_version = 'challenger') AS challenger
    FROM ${labelled_scores} WHERE model_version IN ('champion', 'challenger')
    GROUP BY score_date, account_id HAVING count(DISTINCT model_version) = 2
), judged AS (
    SELECT score_date || ' champion' AS segment, champion AS y_score, y_true FROM common
    UNION ALL SELECT score_date || ' challenger', challenger, y_true FROM common
), areas AS ${separation},
ranked AS (
    SELECT score_date, y_true,
        rank() OVER (PARTITION BY score_date ORDER BY champion)
            + (count(*) OVER (PARTITION BY score_date, champion) - 1) / 2 AS a,
        rank() OVER (PARTITION BY score_date ORDER BY challenger)
            + (count(*) OVER (PARTITION BY score_date, challenger) - 1) / 2 AS b
    FROM common
)
SELECT score_date, count(*) AS accounts, sum(y_true)::BIGINT AS defaults,
    (SELECT auc FROM areas WHERE segment = score_date || ' champion') AS champion_auc,
    (SELECT auc FROM areas WHERE segment = score_date || ' challenger') AS challenger_auc,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rank_correlation
FROM ranked GROUP BY score_date

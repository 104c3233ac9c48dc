-- ROC area and KS per segment of a table called judged, which has y_score and y_true.
SELECT segment,
    sum(good * (bad_so_far - bad / 2)) / nullif(sum(bad) * sum(good), 0) AS auc,
    max(abs(bad_so_far / nullif(all_bad, 0) - good_so_far / nullif(all_good, 0))) AS ks
FROM (
    SELECT *, sum(bad) OVER so_far AS bad_so_far, sum(good) OVER so_far AS good_so_far,
        sum(bad) OVER whole AS all_bad, sum(good) OVER whole AS all_good
    FROM (SELECT segment, y_score, sum(y_true) AS bad, sum(1 - y_true) AS good FROM judged GROUP BY ALL)
    WINDOW whole AS (PARTITION BY segment), so_far AS (PARTITION BY segment ORDER BY y_score DESC)
)
GROUP BY segment

SELECT event_date, count(*) AS txn_count, sum(amount)::DOUBLE AS spend,
    count(*) FILTER (y_score IS NULL) AS unscored_count,
    coalesce(sum(amount) FILTER (y_score IS NULL), 0)::DOUBLE AS unscored_spend,
    coalesce(sum(amount::DOUBLE * y_score), 0) AS pd_weighted_spend
FROM ${clean_transactions} AS txn
ASOF LEFT JOIN (FROM ${account_scores} WHERE model_version = 'champion') AS score
    ON txn.account_id = score.account_id AND event_date >= score_date
GROUP BY event_date

WITH merchants AS (
    SELECT account_id, merchant_id, sum(amount) AS spend,
        spend::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY account_id))::DOUBLE AS share
    FROM ${march_silver} WHERE merchant_id IS NOT NULL GROUP BY account_id, merchant_id
)
SELECT account_id, count(*) AS merchant_count,
    first(merchant_id ORDER BY spend DESC, merchant_id) AS top_merchant_id,
    max(share) AS top_share, sum(share * share) AS concentration
FROM merchants GROUP BY account_id

WITH gold AS (
    SELECT process_date, row_count, list_filter([
        {name: 'null_accounts', column_name: NULL::VARCHAR, observed: null_accounts::DOUBLE},
        {name: 'surplus_rows', column_name: NULL::VARCHAR, observed: surplus_rows::DOUBLE},
        {name: 'negative_money_rows', column_name: NULL::VARCHAR, observed: negative_money_rows::DOUBLE}
    ], lambda breach: breach.observed > 0) AS gold_failed
    FROM ${check_layer_contract} WHERE layer = 'gold'
), features AS (
    -- Negative spend has stopped at gold, so only null rates and negative counts can fail here.
    SELECT process_date, coalesce(list(
        {name: check_name, column_name: column_name, observed: if(check_name = 'null_rate', observed, violations)}
        ORDER BY check_name DESC, column_name
    ) FILTER (NOT passed), []) AS features_failed
    FROM ${feature_quality_report} GROUP BY process_date
), training AS (
    SELECT process_date, sum(behavioral_stress_flag)::BIGINT AS stressed, sum(default_6m)::BIGINT AS defaults
    FROM ${gold_features} JOIN ${forward_default_labels} USING (process_date, account_id) GROUP BY process_date
), dates AS (
    FROM gold JOIN features USING (process_date) LEFT JOIN training USING (process_date)
), reached AS (
    SELECT process_date, 'gold' AS layer, row_count, NULL AS stressed, NULL AS defaults, gold_failed AS failed
    FROM dates
    UNION ALL
    SELECT process_date, 'features', row_count, NULL, NULL, features_failed FROM dates WHERE len(gold_failed) = 0
    UNION ALL
    SELECT process_date, 'training', row_count, stressed, defaults,
        if(100 * defaults BETWEEN 2 * row_count AND 15 * row_count, [],
           [{name: 'default_rate', column_name: NULL::VARCHAR, observed: defaults / row_count}])
    FROM dates WHERE len(gold_failed) + len(features_failed) = 0
)
SELECT * EXCLUDE (failed), len(failed)::INT AS failures, failed[1].name AS failed_check,
    failed[1].column_name AS failed_column, failed[1].observed AS observed,
    if(len(failed) = 0, row_count, 0) AS published_rows
FROM reached

WITH marked AS (
    SELECT *, process_date = min(process_date) OVER () AS in_baseline
    FROM ${feature_values} WHERE feature <> 'behavioral_stress_flag'
), counted AS (
    SELECT *, (in_baseline AND value IS NOT NULL)::INT AS counts FROM marked
), binned AS (
    SELECT feature, process_date, if(value IS NULL, -1, least(9,
        10 * (sum(counts) OVER (PARTITION BY feature ORDER BY value) - sum(counts) OVER (PARTITION BY feature, value))
        // greatest(sum(counts) OVER (PARTITION BY feature), 1))) AS bin
    FROM counted
), shares AS (
    SELECT feature, process_date, count(*) AS row_count, slot,
        (count(*) FILTER (bin = slot) + 0.5) / (count(*) + 5.5) AS share
    FROM (SELECT *, unnest(range(-1, 10)) AS slot FROM binned) GROUP BY feature, process_date, slot
), compared AS (
    SELECT *, first(share) OVER in_order AS baseline FROM shares
    WINDOW in_order AS (PARTITION BY feature, slot ORDER BY process_date)
    QUALIFY row_number() OVER in_order > 1
)
SELECT feature, process_date, row_count, sum((share - baseline) * ln(share / baseline)) AS psi
FROM compared GROUP BY ALL

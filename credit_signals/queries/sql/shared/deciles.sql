-- The rows of a table called scores, each with its run's decile bucket.
WITH runs AS (
    SELECT score_date, model_version, list(y_score ORDER BY y_score) AS sorted, count(*) - 1 AS top
    FROM scores GROUP BY ALL
), edges AS (
    SELECT score_date, model_version, list_sort(list_distinct([
        sorted[top * k // 10 + 1]
        + (sorted[least(top * k // 10 + 1, top) + 1] - sorted[top * k // 10 + 1]) * (top * k % 10 / 10)
        FOR k IN range(11)
    ])) AS edges
    FROM runs
)
SELECT scores.*,
    CASE WHEN len(edges) > 1 THEN greatest(len([e FOR e IN edges IF e < y_score]) - 1, 0) END::INT AS bucket,
    edges[bucket + 1] AS lower_edge, edges[bucket + 2] AS upper_edge
FROM scores JOIN edges USING (score_date, model_version)

WITH counts AS (
    SELECT 'clustering' AS task, run_id, count(*) AS n FROM cluster_outputs GROUP BY run_id
    UNION ALL SELECT 'classification', run_id, count(*) FROM class_outputs GROUP BY run_id
    UNION ALL SELECT 'regression', run_id, count(*) FROM regression_outputs GROUP BY run_id
)
SELECT runs.run_id, coalesce(a.n, 0) AS rows_a, coalesce(b.n, 0) AS rows_b,
       greatest(rows_a, rows_b) AS size, rows_b > rows_a AS swapped
FROM runs
LEFT JOIN counts a ON a.task = runs.task AND a.run_id = runs.base_run_id
LEFT JOIN counts b ON b.task = runs.task AND b.run_id = runs.run_id
WHERE runs.base_run_id IS NOT NULL AND runs.task IN ('clustering', 'classification', 'regression')

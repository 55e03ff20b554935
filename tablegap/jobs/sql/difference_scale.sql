WITH extremes AS (
    SELECT run_id, min(prediction) AS low, max(prediction) AS high
    FROM regression_outputs WHERE isfinite(prediction) GROUP BY run_id
), gaps AS (
    SELECT runs.run_id, a.low AS min_a, a.high AS max_a, b.low AS min_b, b.high AS max_b,
           greatest(abs(a.high - b.low), abs(b.high - a.low)) AS widest
    FROM runs
    LEFT JOIN extremes a ON a.run_id = runs.base_run_id
    LEFT JOIN extremes b ON b.run_id = runs.run_id
    WHERE runs.task = 'regression' AND runs.base_run_id IS NOT NULL
)
SELECT * EXCLUDE (widest), CASE WHEN widest = 0 THEN 1 ELSE widest END AS scale FROM gaps

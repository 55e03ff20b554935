WITH pairs AS (
    FROM runs WHERE task = 'classification' AND base_run_id IS NOT NULL
), counts AS (
    SELECT pairs.run_id, grouping(record_id, predicted_class) AS grain,
           count(*) FILTER (o.run_id = pairs.base_run_id) AS p, count(*) FILTER (o.run_id = pairs.run_id) AS q
    FROM pairs LEFT JOIN class_outputs o ON o.run_id IN (pairs.run_id, pairs.base_run_id)
    GROUP BY pairs.run_id, CUBE (record_id, predicted_class)
), totals AS (
    SELECT run_id, max(greatest(p, q)) AS size, max(least(p, q)) AS m,
           sum(least(p, q)) FILTER (grain = 0)::BIGINT AS z,
           sum(least(p, q)) FILTER (grain = 1) - z AS i,
           sum(least(p, q)) FILTER (grain = 2) - z AS c
    FROM counts GROUP BY run_id
)
SELECT run_id, size, z AS exact_pairs,
       CASE WHEN m = 0 THEN 1 ELSE 1 - (z + least(m - z, i + c) / 2) / size END AS lower_bound,
       CASE WHEN m = 0 THEN 1 ELSE 1 - (z + greatest(i, c) / 2) / size END AS upper_bound
FROM totals

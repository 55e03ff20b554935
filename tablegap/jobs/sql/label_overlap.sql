WITH members AS (SELECT DISTINCT run_id, record_id, cluster_label FROM cluster_outputs)
SELECT runs.run_id, a.cluster_label AS label_a, b.cluster_label AS label_b, count(*) AS overlap
FROM runs
JOIN members a ON a.run_id = runs.base_run_id
JOIN members b ON b.run_id = runs.run_id AND b.record_id = a.record_id
WHERE runs.task = 'clustering'
GROUP BY ALL

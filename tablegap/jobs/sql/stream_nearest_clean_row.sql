WITH pairs AS (
    SELECT change_id, a.row_id AS id_a,
           ((a.full_name IS DISTINCT FROM b.full_name)::INT + (a.address IS DISTINCT FROM b.address)::INT) / 2 AS cost
    FROM (SELECT DISTINCT change_id, full_name, address FROM record_changes WHERE NOT is_delete) b
    LEFT JOIN records_clean a
      ON a.full_name IS NOT DISTINCT FROM b.full_name OR a.address IS NOT DISTINCT FROM b.address
    QUALIFY cost = min(cost) OVER (PARTITION BY change_id)
)
SELECT change_id, min(id_a) AS id_a, CASE WHEN count(id_a) = 0 THEN 1 ELSE min(cost) END AS distance,
       count(id_a) AS candidates
FROM pairs GROUP BY change_id

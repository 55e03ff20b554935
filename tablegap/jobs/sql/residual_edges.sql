WITH edges AS (
    SELECT id_a, id_b, min(distance) AS distance
    FROM candidate_edges WHERE distance >= 0 AND distance < 1 GROUP BY ALL
)
FROM edges
QUALIFY min(distance) OVER (PARTITION BY id_a) > 0 AND min(distance) OVER (PARTITION BY id_b) > 0

WITH RECURSIVE edges AS (
    SELECT id_a, id_b, min(distance) AS distance
    FROM candidate_edges WHERE distance >= 0 AND distance < 1 GROUP BY ALL
), steps AS (
    SELECT 'a' AS side, id_a AS row_id, 'b' AS next_side, id_b AS next_id FROM edges
    UNION ALL SELECT 'b', id_b, 'a', id_a FROM edges
), reached(side, row_id, component) USING KEY (side, row_id) AS (
    SELECT DISTINCT 'a', id_a, id_a FROM edges
    UNION ALL
    SELECT next_side, next_id, min(reached.component)
    FROM reached
    JOIN steps USING (side, row_id)
    LEFT JOIN recurring.reached known ON known.side = next_side AND known.row_id = next_id
    WHERE known.component IS NULL OR reached.component < known.component
    GROUP BY next_side, next_id
)
FROM reached

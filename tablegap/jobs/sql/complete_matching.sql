WITH keyed AS (
    SELECT a.row_id AS id_a, b.row_id AS id_b,
           ((a.full_name IS DISTINCT FROM b.full_name)::INT + (a.address IS DISTINCT FROM b.address)::INT) / 2 AS distance
    FROM (FROM records_clean QUALIFY count(*) OVER (PARTITION BY record_id) = 1) a
    JOIN (FROM records_noisy QUALIFY count(*) OVER (PARTITION BY record_id) = 1) b USING (record_id)
), free_a AS (
    SELECT row_id AS id_a, row_number() OVER (ORDER BY row_id) AS k FROM records_clean ANTI JOIN keyed ON row_id = id_a
), free_b AS (
    SELECT row_id AS id_b, row_number() OVER (ORDER BY row_id) AS k FROM records_noisy ANTI JOIN keyed ON row_id = id_b
)
SELECT *, 'keyed' AS kind FROM keyed
UNION ALL
SELECT id_a, id_b, 1, CASE WHEN id_a IS NULL OR id_b IS NULL THEN 'surplus' ELSE 'leftover' END
FROM free_a FULL JOIN free_b USING (k)

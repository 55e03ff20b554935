WITH confirmed AS (
    SELECT count(*) OVER (PARTITION BY id_a) > 1 OR count(*) OVER (PARTITION BY id_b) > 1 AS clashes,
           ((a.full_name IS DISTINCT FROM b.full_name)::INT + (a.address IS DISTINCT FROM b.address)::INT) / 2 AS cost
    FROM (SELECT DISTINCT id_a, id_b FROM reviewed_pairs WHERE same_person)
    JOIN records_clean a ON a.row_id = id_a
    JOIN records_noisy b ON b.row_id = id_b
), totals AS (
    SELECT greatest((SELECT count(*) FROM records_clean), (SELECT count(*) FROM records_noisy)) AS size,
           count(*) FILTER (clashes) AS conflicts,
           count(*) FILTER (NOT clashes AND cost < 1) AS matched_pairs,
           sum(cost) FILTER (NOT clashes AND cost < 1) AS total
    FROM confirmed
)
SELECT size, conflicts, matched_pairs,
       coalesce((total + size - matched_pairs) / size, 1) AS distance,
       coalesce(total / matched_pairs, 1) AS matched_distance
FROM totals

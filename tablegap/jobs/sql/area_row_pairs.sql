WITH sides AS (
    SELECT true AS is_a, * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM records_clean
    UNION ALL
    SELECT false, * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM records_noisy
), scaled AS (
    SELECT *, coalesce(nullif(greatest(
        abs(max(income) FILTER (is_a) OVER () - min(income) FILTER (NOT is_a) OVER ()),
        abs(max(income) FILTER (NOT is_a) OVER () - min(income) FILTER (is_a) OVER ())), 0), 1) AS scale
    FROM sides
), pairs AS (
    SELECT a.row_id AS id_a, b.row_id AS id_b, a.area_id, coalesce(a.occupation = b.occupation, false) AS same_key,
           abs(a.income - b.income) / a.scale AS gap,
           coalesce(CASE WHEN same_key THEN gap ELSE (1 + gap) / 2 END, 1) AS distance
    FROM scaled a JOIN scaled b ON a.is_a AND NOT b.is_a AND a.area_id = b.area_id
)
SELECT area_id, id_a, id_b, distance FROM pairs

SELECT a.row_id AS id_a, b.row_id AS id_b,
       ((a.full_name IS DISTINCT FROM b.full_name)::INT + (a.address IS DISTINCT FROM b.address)::INT) / 2 AS distance
FROM records_clean a JOIN records_noisy b
  ON a.full_name IS NOT DISTINCT FROM b.full_name OR a.address IS NOT DISTINCT FROM b.address

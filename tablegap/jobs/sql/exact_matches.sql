WITH a AS (
    SELECT *, row_number() OVER (PARTITION BY occupation, weekly_hours ORDER BY row_id) AS k FROM records_clean
), b AS (
    SELECT *, row_number() OVER (PARTITION BY occupation, weekly_hours ORDER BY row_id) AS k FROM records_noisy
)
SELECT a.row_id AS id_a, b.row_id AS id_b, a.occupation, a.weekly_hours
FROM a JOIN b
  ON a.k = b.k AND a.occupation IS NOT DISTINCT FROM b.occupation AND a.weekly_hours IS NOT DISTINCT FROM b.weekly_hours

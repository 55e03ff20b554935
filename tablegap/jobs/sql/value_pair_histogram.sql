WITH pairs AS (
    SELECT (a.occupation IS DISTINCT FROM b.occupation)::INT + (a.birth_date IS DISTINCT FROM b.birth_date)::INT AS n
    FROM records_clean a, records_noisy b
)
SELECT n::INT AS differing_columns, n / 2 AS distance, coalesce(pairs, 0) AS pair_count
FROM range(3) AS possible(n) LEFT JOIN (SELECT n, count(*) AS pairs FROM pairs GROUP BY n) USING (n)

SELECT record_id, full_name, address, birth_date, occupation,
       count(*) FILTER (is_a) AS rows_a, count(*) FILTER (NOT is_a) AS rows_b
FROM (SELECT *, true AS is_a FROM records_clean UNION ALL SELECT *, false FROM records_noisy)
GROUP BY ALL
HAVING rows_a <> rows_b

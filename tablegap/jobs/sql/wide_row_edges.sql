SELECT a.row_id AS id_a, b.row_id AS id_b,
       ((a.record_id IS DISTINCT FROM b.record_id)::INT
        + (a.full_name IS DISTINCT FROM b.full_name)::INT
        + (a.address IS DISTINCT FROM b.address)::INT
        + (a.birth_date IS DISTINCT FROM b.birth_date)::INT
        + (a.occupation IS DISTINCT FROM b.occupation)::INT
        + (a.schooling IS DISTINCT FROM b.schooling)::INT
        + (a.weekly_hours IS DISTINCT FROM b.weekly_hours)::INT
        + (a.income IS DISTINCT FROM b.income)::INT) / 8 AS distance
FROM records_clean a, records_noisy b
WHERE distance <= 2 / 8

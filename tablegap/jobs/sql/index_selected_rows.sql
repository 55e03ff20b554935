SELECT row_number() OVER (ORDER BY predicted_class NULLS LAST, record_id NULLS LAST, run_id) - 1 AS row_index,
       predicted_class AS predicted_class_n1, record_id AS record_id_n1, run_id AS run_id_n1
FROM class_outputs

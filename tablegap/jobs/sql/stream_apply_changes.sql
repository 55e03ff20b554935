WITH latest AS (
    FROM record_changes QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT row_id, full_name, address, occupation, income, make_timestamp(epoch_us(changed_at)) AS changed_at
FROM latest WHERE NOT is_delete
UNION ALL
SELECT row_id, full_name, address, occupation, income, NULL FROM records_noisy ANTI JOIN latest USING (row_id)

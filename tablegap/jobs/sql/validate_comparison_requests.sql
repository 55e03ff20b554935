WITH folders AS (
    SELECT folder, column_count,
           count(*) FILTER (trim(line_text, ' ') <> '' AND NOT (has_header AND line_no = 0)) AS n
    FROM csv_folders LEFT JOIN csv_lines USING (folder) GROUP BY ALL
), requests AS (
    SELECT *,
           CASE WHEN len(col_roles.value_cols) = 2 THEN 'value'
                WHEN len(col_roles.value_cols) = 1 AND len(col_roles.match_cols) = 1 THEN 'label'
                WHEN len(col_roles.value_cols) = 1 AND len(col_roles.difference_cols) = 1 THEN 'numeric' END AS fitting,
           col_roles.value_cols[1] AS first_used,
           CASE fitting WHEN 'value' THEN col_roles.value_cols[2] WHEN 'label' THEN col_roles.match_cols[1]
                        WHEN 'numeric' THEN col_roles.difference_cols[1] END AS second_used
    FROM comparison_requests
), judged AS (
    SELECT request_id, fitting, a.n AS rows_a, b.n AS rows_b,
           CASE WHEN a.folder IS NULL OR b.folder IS NULL THEN 'missing_input'
                WHEN a.column_count <> b.column_count THEN 'unequal_widths'
                WHEN (list_count(cols) = len(cols) AND list_min(cols) >= 0 AND list_max(cols) < a.column_count)
                     IS NOT TRUE THEN 'bad_columns'
                WHEN (first_used BETWEEN 0 AND len(cols) - 1 AND second_used BETWEEN 0 AND len(cols) - 1)
                     IS NOT TRUE THEN 'bad_roles'
                WHEN (lower(matcher) IN ('hungarian', 'greedy', 'auction')) IS NOT TRUE THEN 'bad_matcher'
                ELSE 'ok' END AS verdict
    FROM requests LEFT JOIN folders a ON a.folder = folder_a LEFT JOIN folders b ON b.folder = folder_b
)
SELECT request_id, verdict,
       CASE WHEN verdict = 'ok' THEN fitting END AS metric,
       CASE WHEN verdict = 'ok' THEN greatest(rows_a, rows_b) END AS size,
       CASE WHEN verdict = 'ok' THEN rows_b > rows_a END AS swapped
FROM judged

WITH all_rows AS (
    SELECT 'partners' AS table_name, to_json(t) AS whole_row FROM partners t
    UNION ALL SELECT 'staff_users', to_json(t) FROM staff_users t
    UNION ALL SELECT 'student_term_line_items', to_json(t) FROM student_term_line_items t
    UNION ALL SELECT 'line_item_states', to_json(t) FROM line_item_states t
    UNION ALL SELECT 'payment_decisions', to_json(t) FROM payment_decisions t
    UNION ALL SELECT 'invoices', to_json(t) FROM invoices t
    UNION ALL SELECT 'student_line_items', to_json(t) FROM student_line_items t
    UNION ALL SELECT 'term_line_items', to_json(t) FROM term_line_items t
    UNION ALL SELECT 'legacy_line_items', to_json(t) FROM legacy_line_items t
    UNION ALL SELECT 'tuition_eligibility_overrides', to_json(t) FROM tuition_eligibility_overrides t
    UNION ALL SELECT 'payor_control_flags', to_json(t) FROM payor_control_flags t
    UNION ALL SELECT 'permitted_keys', to_json(t) FROM permitted_keys t
), cells AS (
    SELECT table_name, whole_row, column_name, json_extract_string(whole_row, column_name) AS cell
    FROM (SELECT *, unnest(json_keys(whole_row)) AS column_name FROM all_rows)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') != '' AND trim(cell, ' ') != cell) AS padded_count
FROM cells
GROUP BY table_name, column_name

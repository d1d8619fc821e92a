WITH line_keys AS (
    SELECT term_code || '_' || partner_student_id AS key FROM student_term_line_items
    UNION
    SELECT t.term_code || '_' || s.student_external_id
    FROM term_line_items t JOIN student_line_items s ON s.id = t.student_line_item_id
)
SELECT override_id, key, updated_at,
       CASE WHEN key IS NULL THEN 'no_key'
            WHEN key IN (SELECT key FROM line_keys) THEN 'not_committed'
            WHEN student_external_id IN (SELECT student_id FROM committed_lines) THEN 'other_term'
            ELSE 'unknown_student' END AS cause
FROM judged_overrides
WHERE status = 'unmatched'

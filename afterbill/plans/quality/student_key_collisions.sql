WITH uses AS (
    SELECT term_code, student_id, member_uuid, true AS is_line FROM committed_lines
    UNION ALL
    SELECT term_code, student_external_id, NULL, false FROM tuition_eligibility_overrides
)
SELECT term_code || '_' || student_id AS key, count(DISTINCT (term_code, student_id)) AS spellings,
       count(DISTINCT translate(member_uuid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS members,
       count(*) FILTER (is_line) AS line_count, count(*) FILTER (NOT is_line) AS override_count
FROM uses
WHERE key IS NOT NULL
GROUP BY key
HAVING spellings > 1 OR members > 1

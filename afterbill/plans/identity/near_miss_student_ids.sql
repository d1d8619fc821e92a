WITH spellings AS (
    SELECT override_id, term_code, student_external_id AS student_id FROM judged_overrides WHERE status = 'unmatched'
    UNION
    SELECT NULL, term_code, student_id FROM committed_lines
), cleaned AS (
    SELECT *, translate(trim(term_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS term,
              translate(trim(student_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id
    FROM spellings
)
-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the edit is spelled out on code points.
SELECT o.override_id, l.term_code AS line_term_code, l.student_id AS line_student_id,
       (o.id != l.id)::INTEGER AS distance
FROM cleaned o
JOIN cleaned l ON l.term = o.term
WHERE o.override_id IS NOT NULL AND l.override_id IS NULL
  AND CASE WHEN levenshtein(o.id, l.id) <= 4 THEN list_bool_or([
      left(o.id, n) = left(l.id, n) AND (substr(o.id, n + 2) IN (substr(l.id, n + 2), substr(l.id, n + 1))
                                         OR substr(o.id, n + 1) = substr(l.id, n + 2))
      FOR n IN range(length(o.id) + 1)
  ]) END

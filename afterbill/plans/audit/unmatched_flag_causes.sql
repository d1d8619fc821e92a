WITH line_keys AS (
    SELECT term_code || '_' || member_uuid AS key FROM student_term_line_items
    UNION
    SELECT t.term_code || '_' || s.member_uuid
    FROM term_line_items t JOIN student_line_items s ON s.id = t.student_line_item_id
), cleaned AS (
    SELECT flag_id,
           translate(trim(term_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
           translate(trim(member_uuid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account
    FROM (SELECT id AS flag_id, term_code, member_uuid FROM payor_control_flags
          UNION
          SELECT NULL, term_code, member_uuid FROM committed_lines)
), billed AS (
    SELECT term, account FROM cleaned WHERE flag_id IS NULL
)
SELECT v.flag_id, v.key, v.created_at,
       CASE WHEN v.key IS NULL THEN 'no_key'
            WHEN EXISTS (SELECT 1 FROM billed b WHERE b.account = f.account AND b.term = f.term) THEN 'misspelled'
            WHEN v.key IN (SELECT key FROM line_keys) THEN 'not_committed'
            WHEN f.account IN (SELECT account FROM billed) THEN 'other_term'
            ELSE 'unknown_member' END AS cause
FROM flag_verdicts v
JOIN cleaned f USING (flag_id)
WHERE v.status = 'unmatched'

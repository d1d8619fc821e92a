SELECT *
FROM (
    SELECT member_uuid, academic_partner_id, partner_student_id AS student_id FROM student_term_line_items
    UNION
    SELECT member_uuid, academic_partner_id, student_external_id FROM student_line_items
)
WHERE member_uuid IS NOT NULL

SELECT DISTINCT l.member_uuid, l.partner_student_id AS student_id, school.name AS ap_name, l.academic_partner_id,
       d.employee_id, d.employer_uuid, employer.name AS ep_name
FROM student_term_line_items l
JOIN decision_payload_extract d ON d.decision_id = l.current_payment_decision_id
JOIN partners school ON school.id = l.academic_partner_id
JOIN partners employer ON employer.uuid = d.employer_uuid
WHERE l.current_state_name = 'Committed'

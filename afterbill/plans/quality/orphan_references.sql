WITH orphans(table_name, column_name, row_id, missing_id) AS (
    SELECT 'tuition_eligibility_overrides', 'academic_partner_id', c.id, c.academic_partner_id
    FROM tuition_eligibility_overrides c ANTI JOIN partners p ON p.id = c.academic_partner_id
    UNION
    SELECT 'tuition_eligibility_overrides', 'actor_id', c.id, c.actor_id
    FROM tuition_eligibility_overrides c ANTI JOIN staff_users p ON p.id = c.actor_id
    UNION
    SELECT 'payor_control_flags', 'academic_partner_id', c.id, c.academic_partner_id
    FROM payor_control_flags c ANTI JOIN partners p ON p.id = c.academic_partner_id
    UNION
    SELECT 'student_term_line_items', 'academic_partner_id', c.id, c.academic_partner_id
    FROM student_term_line_items c ANTI JOIN partners p ON p.id = c.academic_partner_id
    UNION
    SELECT 'student_term_line_items', 'current_payment_decision_id', c.id, c.current_payment_decision_id
    FROM student_term_line_items c ANTI JOIN payment_decisions p ON p.id = c.current_payment_decision_id
    UNION
    SELECT 'line_item_states', 'student_term_line_item_id', c.id, c.student_term_line_item_id
    FROM line_item_states c ANTI JOIN student_term_line_items p ON p.id = c.student_term_line_item_id
    UNION
    SELECT 'payment_decisions', 'student_term_line_item_id', c.id, c.student_term_line_item_id
    FROM payment_decisions c ANTI JOIN student_term_line_items p ON p.id = c.student_term_line_item_id
    UNION
    SELECT 'student_line_items', 'academic_partner_id', c.id, c.academic_partner_id
    FROM student_line_items c ANTI JOIN partners p ON p.id = c.academic_partner_id
    UNION
    SELECT 'student_line_items', 'invoice_id', c.id, c.invoice_id
    FROM student_line_items c ANTI JOIN invoices p ON p.id = c.invoice_id
    UNION
    SELECT 'term_line_items', 'student_line_item_id', c.id, c.student_line_item_id
    FROM term_line_items c ANTI JOIN student_line_items p ON p.id = c.student_line_item_id
)
SELECT *, if(missing_id IS NULL, 'unset', 'dangling') AS problem FROM orphans

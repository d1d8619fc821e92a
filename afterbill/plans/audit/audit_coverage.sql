WITH outcomes AS (
    SELECT 'student_term_line_items' AS table_name,
           CASE WHEN l.current_state_name IS DISTINCT FROM 'Committed' THEN 'not_committed'
                WHEN d.id IS NULL THEN 'unknown_decision'
                WHEN l.id IN (SELECT student_term_line_item_id FROM line_item_states WHERE name = 'Committed')
                THEN 'audited'
                ELSE 'no_commit_logged' END AS outcome
    FROM student_term_line_items l
    LEFT JOIN payment_decisions d ON d.id = l.current_payment_decision_id
    UNION ALL
    SELECT 'term_line_items',
           CASE WHEN s.id IS NULL THEN 'unknown_student_line'
                WHEN i.id IS NULL THEN 'unknown_invoice'
                WHEN i.state IS DISTINCT FROM 'COMMITTED' THEN 'not_committed'
                WHEN p.id IS NULL THEN 'unknown_school'
                ELSE 'audited' END
    FROM term_line_items t
    LEFT JOIN student_line_items s ON s.id = t.student_line_item_id
    LEFT JOIN invoices i ON i.id = s.invoice_id
    LEFT JOIN partners p ON p.id = s.academic_partner_id
    UNION ALL
    SELECT 'legacy_line_items', 'audited' FROM legacy_line_items
    UNION ALL
    SELECT 'tuition_eligibility_overrides',
           CASE WHEN u.id IS NULL THEN 'unknown_author' WHEN p.id IS NULL THEN 'unknown_school' ELSE 'audited' END
    FROM tuition_eligibility_overrides o
    LEFT JOIN staff_users u ON u.id = o.actor_id
    LEFT JOIN partners p ON p.id = o.academic_partner_id
    UNION ALL
    SELECT 'payor_control_flags',
           CASE WHEN f.deleted_at IS NOT NULL THEN 'withdrawn'
                WHEN p.id IS NULL THEN 'unknown_school'
                ELSE 'audited' END
    FROM payor_control_flags f
    LEFT JOIN partners p ON p.id = f.academic_partner_id
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL

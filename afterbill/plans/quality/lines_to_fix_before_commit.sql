SELECT l.id AS line_id, r.key, l.current_state_name AS state, d.payment_reason, r.override_id, r.updated_at,
       r.tuition_eligible, c.finding
FROM student_term_line_items l
JOIN payment_decisions d ON d.id = l.current_payment_decision_id
JOIN standing_rulings r ON r.key = l.term_code || '_' || l.partner_student_id
JOIN contradicted_rulings c ON c.tuition_eligible = r.tuition_eligible AND c.payment_reason = d.payment_reason
WHERE lower(trim(coalesce(l.current_state_name, ''), ' ')) NOT IN ('committed', 'cancelled')
  AND NOT EXISTS (
      FROM line_item_states s WHERE s.student_term_line_item_id = l.id AND lower(trim(s.name, ' ')) = 'committed'
  )

SELECT i.id AS invoice_id, t.term_code, s.student_external_id AS student_id, s.member_uuid,
       i.updated_at AS commit_date, s.created_at, t.cost_cents, t.funded_cents
FROM term_line_items t
JOIN student_line_items s ON s.id = t.student_line_item_id
JOIN invoices i ON i.id = s.invoice_id
WHERE i.state = 'COMMITTED' AND s.academic_partner_id IN (SELECT id FROM partners)

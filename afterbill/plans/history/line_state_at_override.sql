WITH pairs AS (
    SELECT o.id AS override_id, l.id AS line_id, o.updated_at
    FROM tuition_eligibility_overrides o
    JOIN student_term_line_items l
      ON l.term_code || '_' || l.partner_student_id = o.term_code || '_' || o.student_external_id
    WHERE o.updated_at IS NOT NULL
), with_state AS (
    SELECT p.*, s.name AS state, s.set_on AS state_since
    FROM pairs p
    LEFT JOIN line_item_states s
      ON s.student_term_line_item_id = p.line_id AND s.name IS NOT NULL AND s.set_on <= p.updated_at
    QUALIFY row_number() OVER (PARTITION BY p.override_id, p.line_id ORDER BY s.set_on DESC, s.id DESC) = 1
)
SELECT p.* EXCLUDE (updated_at), d.payment_reason
FROM with_state p
LEFT JOIN payment_decisions d ON d.student_term_line_item_id = p.line_id AND d.created_at <= p.updated_at
QUALIFY row_number() OVER (PARTITION BY p.override_id, p.line_id ORDER BY d.created_at DESC, d.id DESC) = 1

WITH priced AS (
    SELECT 'invoice' AS source, * EXCLUDE (invoice_id) FROM invoice_charges
    UNION ALL
    SELECT 'legacy', term_code, partner_student_id, member_uuid, benefit_locked_on, benefit_locked_on,
           net_ta_cents, employer_payment_obligation
    FROM legacy_line_items
)
SELECT source, term_code, student_id, member_uuid, commit_date, created_at,
       CASE WHEN cost_cents = funded_cents THEN 'Full Payment Facilitated'
            WHEN funded_cents > 0 THEN 'Hit funding cap'
            ELSE 'Other Payment Status' END AS payment_reason,
       cost_cents, funded_cents
FROM priced
UNION ALL
SELECT 'term', l.term_code, l.partner_student_id, l.member_uuid, s.set_on, l.created_at, d.payment_reason, NULL, NULL
FROM line_item_states s
JOIN student_term_line_items l ON l.id = s.student_term_line_item_id
JOIN payment_decisions d ON d.id = l.current_payment_decision_id
WHERE s.name = 'Committed' AND l.current_state_name = 'Committed'

WITH first_commits AS (
    SELECT student_term_line_item_id AS line_id, min(set_on) AS first_commit
    FROM line_item_states
    WHERE name = 'Committed'
    GROUP BY line_id
), billed AS (
    SELECT c.*, d.payment_reason AS billed_reason
    FROM first_commits c
    JOIN payment_decisions d ON d.student_term_line_item_id = c.line_id AND d.created_at <= c.first_commit
    QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY d.created_at DESC, d.id DESC) = 1
)
SELECT b.*, d.payment_reason AS current_reason, d.created_at AS changed_at
FROM student_term_line_items l
JOIN payment_decisions d ON d.id = l.current_payment_decision_id
JOIN billed b ON b.line_id = l.id
WHERE l.current_state_name = 'Committed' AND d.created_at > b.first_commit
  AND d.payment_reason IS DISTINCT FROM b.billed_reason

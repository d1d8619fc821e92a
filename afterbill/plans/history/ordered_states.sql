SELECT *, lag(state) OVER in_order AS previous_state, lead(state) OVER in_order AS next_state,
       lead(set_on) OVER in_order AS next_on
FROM (SELECT DISTINCT id, student_term_line_item_id AS line_id, name AS state, set_on FROM line_item_states)
WHERE line_id IS NOT NULL AND state IS NOT NULL AND set_on IS NOT NULL
WINDOW in_order AS (PARTITION BY line_id ORDER BY set_on, id)

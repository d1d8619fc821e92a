SELECT DISTINCT id, student_term_line_item_id, name, set_on, synced_at
FROM line_item_states
WHERE student_term_line_item_id IS NOT NULL AND name IS NOT NULL AND set_on IS NOT NULL

SELECT l.id AS line_id, l.current_state_name, s.state AS logged_state, s.set_on AS logged_at,
       CASE WHEN l.current_state_name = 'Committed' THEN 'claimed_commit'
            WHEN s.state = 'Committed' THEN 'missed_commit'
            ELSE 'none' END AS effect
FROM student_term_line_items l
LEFT JOIN (SELECT * FROM ordered_states WHERE next_on IS NULL) s ON s.line_id = l.id
WHERE l.current_state_name IS DISTINCT FROM s.state

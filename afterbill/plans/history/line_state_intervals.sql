WITH numbered AS (
    SELECT *, count(*) FILTER (state IS DISTINCT FROM previous_state)
                  OVER (PARTITION BY line_id ORDER BY set_on, id) AS seq
    FROM ordered_states
)
SELECT line_id, seq, state, count(*) AS events, min(set_on) AS valid_from,
       lead(min(set_on)) OVER (PARTITION BY line_id ORDER BY seq) AS valid_to
FROM numbered
GROUP BY line_id, seq, state

SELECT id AS state_id, line_id, state, set_on AS stalled_since, next_on AS resumed_at
FROM ordered_states
WHERE state NOT IN ('Committed', 'Cancelled')
  AND epoch_us(coalesce(next_on, (SELECT max(set_on) FROM ordered_states))) - epoch_us(set_on) > 30 * 86400000000

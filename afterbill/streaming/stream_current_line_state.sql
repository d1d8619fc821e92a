SELECT line_id, max(s.state) FILTER (next_on IS NULL) AS state, max(set_on) AS state_since, count(*) AS events,
       count(*) FILTER (s.state = 'Committed') AS commits,
       min(set_on) FILTER (s.state = 'Committed') AS first_commit,
       max(set_on) FILTER (s.state = 'Committed') AS last_commit
FROM ordered_states s
GROUP BY line_id

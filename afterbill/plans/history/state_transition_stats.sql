SELECT state AS from_state, next_state AS to_state, count(*) AS moves, count(DISTINCT line_id) AS line_count,
       avg(wait) AS mean_seconds, median(wait) AS median_seconds, max(wait) AS max_seconds
FROM (SELECT *, (epoch_us(next_on) - epoch_us(set_on)) / 1e6 AS wait FROM ordered_states WHERE next_on IS NOT NULL)
GROUP BY state, next_state

WITH stays AS (
    SELECT state, timezone('UTC', set_on)::DATE AS entered, timezone('UTC', next_on)::DATE AS exited, count(*) AS lines
    FROM ordered_states
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(entered), max(entered), INTERVAL 1 DAY))::DATE AS as_of FROM stays
)
SELECT c.as_of, names.state, coalesce(sum(s.lines), 0)::BIGINT AS line_count
FROM calendar c
CROSS JOIN (SELECT DISTINCT state FROM stays) names
LEFT JOIN stays s ON s.state = names.state AND s.entered <= c.as_of AND c.as_of < coalesce(s.exited, 'infinity')
GROUP BY ALL

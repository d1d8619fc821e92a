WITH counted AS (
    SELECT s.name, l.academic_partner_id, timezone('UTC', s.set_on)::DATE - unnest(range(7))::INTEGER AS first_day
    FROM (SELECT DISTINCT * FROM line_item_states) s
    LEFT JOIN student_term_line_items l ON l.id = s.student_term_line_item_id
    WHERE s.name IN ('Committed', 'Reopened') AND epoch_us(s.synced_at) - epoch_us(s.set_on) <= 72 * 3600000000
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, academic_partner_id,
       count(*) FILTER (name = 'Committed') AS commits, count(*) FILTER (name = 'Reopened') AS reopenings
FROM counted
GROUP BY ALL

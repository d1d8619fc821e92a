WITH pairs AS (
    SELECT o.id AS override_id, o.term_code || '_' || o.student_external_id AS key, s.set_on,
           epoch_us(s.set_on) - epoch_us(o.updated_at) AS apart
    FROM tuition_eligibility_overrides o
    JOIN student_term_line_items l
      ON l.term_code || '_' || l.partner_student_id = o.term_code || '_' || o.student_external_id
    JOIN (SELECT DISTINCT * FROM line_item_states WHERE name = 'Committed') s ON s.student_term_line_item_id = l.id
)
SELECT override_id, key, count(*) FILTER (apart < 0) AS commits_before, count(*) FILTER (apart >= 0) AS commits_after,
       first(set_on ORDER BY abs(apart), set_on) AS nearest_commit
FROM pairs
WHERE abs(apart) <= 86400000000
GROUP BY override_id, key

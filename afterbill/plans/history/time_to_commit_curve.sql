WITH waits AS (
    SELECT l.academic_partner_id, min(s.set_on) IS NOT NULL AS was_committed,
           (epoch_us(coalesce(min(s.set_on), TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(l.created_at))
               // 86400000000 AS age_days
    FROM student_term_line_items l
    LEFT JOIN line_item_states s ON s.student_term_line_item_id = l.id AND s.name = 'Committed'
        AND s.set_on >= l.created_at AND s.set_on < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    WHERE l.academic_partner_id IS NOT NULL AND l.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY l.id, l.academic_partner_id, l.created_at
), steps AS (
    SELECT academic_partner_id, age_days,
           (SELECT count(*) FROM waits w
            WHERE w.academic_partner_id = c.academic_partner_id AND w.age_days >= c.age_days) AS at_risk,
           count(*) AS commits
    FROM waits c
    WHERE was_committed
    GROUP BY academic_partner_id, age_days
)
SELECT *, product(1 - commits / at_risk) OVER (PARTITION BY academic_partner_id ORDER BY age_days) AS uncommitted_share
FROM steps

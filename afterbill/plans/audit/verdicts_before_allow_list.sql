SELECT o.*, l.commit_date, l.created_at AS line_created_at, l.payment_reason,
       least(CASE WHEN o.updated_at > l.commit_date THEN l.commit_date END,
             CASE WHEN o.updated_at > l.created_at AND o.reason = 'mp3override' THEN l.created_at END) AS overdue_since,
       CASE WHEN l.found IS NULL THEN 'unmatched'
            WHEN o.updated_at IS NULL OR l.created_at IS NULL THEN 'incomparable'
            WHEN overdue_since IS NOT NULL THEN if(a.payment_reason IS NULL, 'late', 'suppressed')
            WHEN l.commit_date IS NULL THEN 'incomparable'
            ELSE 'on_time' END AS status
FROM audited_overrides o
LEFT JOIN (SELECT *, true AS found FROM latest_line_by_student) l ON l.key IS NOT DISTINCT FROM o.key
LEFT JOIN agreeing_rulings a ON a.tuition_eligible = o.tuition_eligible AND a.payment_reason = l.payment_reason

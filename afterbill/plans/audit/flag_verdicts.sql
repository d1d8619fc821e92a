SELECT f.flag_id, f.key, f.created_at, l.commit_date,
       CASE WHEN l.found IS NULL THEN 'unmatched'
            WHEN f.created_at IS NULL OR l.commit_date IS NULL THEN 'incomparable'
            WHEN f.created_at > l.commit_date THEN 'late'
            ELSE 'on_time' END AS status,
       CASE WHEN status = 'late' THEN (epoch_us(f.created_at) - epoch_us(l.commit_date)) // 1000000 END AS late_seconds
FROM active_control_flags f
LEFT JOIN (SELECT *, true AS found FROM latest_line_by_member) l ON l.key IS NOT DISTINCT FROM f.key

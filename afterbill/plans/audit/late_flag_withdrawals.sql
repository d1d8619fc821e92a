SELECT f.id AS flag_id, l.key, f.created_at, l.commit_date, f.deleted_at, f.approved_amount AS approved_cents,
       (epoch_us(f.deleted_at) - epoch_us(l.commit_date)) // 1000000 AS late_seconds
FROM payor_control_flags f
JOIN partners p ON p.id = f.academic_partner_id
JOIN latest_line_by_member l ON l.key IS NOT DISTINCT FROM f.term_code || '_' || f.member_uuid
WHERE f.created_at <= l.commit_date AND f.deleted_at > l.commit_date

SELECT f.id AS flag_id, f.term_code || '_' || f.member_uuid AS key, f.created_at, p.name AS ap_name,
       (f.approved_amount * 0.01)::DECIMAL(18, 2) AS approved_amount, f.description,
       'https://admin.example.invalid/member-payments/' || f.member_uuid AS link
FROM payor_control_flags f
JOIN partners p ON p.id = f.academic_partner_id
WHERE f.deleted_at IS NULL

SELECT a.id AS flag_id, b.id AS other_flag_id, greatest(a.created_at, b.created_at) AS overlap_from,
       least(a.deleted_at, b.deleted_at) AS overlap_to,
       coalesce(a.approved_amount = b.approved_amount, false) AS same_amount
FROM payor_control_flags a
JOIN payor_control_flags b ON a.term_code = b.term_code AND a.member_uuid = b.member_uuid AND a.id < b.id
WHERE a.created_at IS NOT NULL AND b.created_at IS NOT NULL AND (overlap_to IS NULL OR overlap_from < overlap_to)

WITH entries AS (
    SELECT 'override' AS kind, id, to_json((term_code, student_external_id, academic_partner_id, actor_id, reason,
                                            tuition_eligible, comment, created_at, updated_at)) AS body
    FROM tuition_eligibility_overrides
    UNION ALL
    SELECT 'flag', id, to_json((term_code, member_uuid, academic_partner_id, approved_amount, description,
                                created_at, deleted_at))
    FROM payor_control_flags
)
SELECT kind, id AS entry_id, min(id) OVER alike AS original_id, count(*) OVER alike AS copies
FROM entries
WINDOW alike AS (PARTITION BY kind, body)
QUALIFY entry_id != original_id

SELECT o.id AS override_id, o.* EXCLUDE (id), o.term_code || '_' || o.student_external_id AS key,
       u.last_name AS override_logged_by, p.name AS ap_name,
       coalesce(key IN (SELECT permitted_key FROM permitted_keys), false) AS permitted
FROM tuition_eligibility_overrides o
JOIN staff_users u ON u.id = o.actor_id
JOIN partners p ON p.id = o.academic_partner_id

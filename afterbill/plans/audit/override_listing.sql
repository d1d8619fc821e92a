SELECT o.override_id, o.created_at, o.key, o.updated_at, o.override_logged_by, o.ap_name, o.reason,
       o.tuition_eligible, o.student_external_id, o.term_code, o.comment,
       'https://admin.example.invalid/member-payments?searchTerm=' || o.student_external_id
           || '&page=0&attribute=studentId' AS mp_search_url,
       p.ep_name
FROM audited_overrides o
LEFT JOIN committed_people p ON p.student_id = o.student_external_id

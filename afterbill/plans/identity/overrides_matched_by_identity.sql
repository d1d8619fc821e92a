WITH owners AS (
    SELECT DISTINCT academic_partner_id, student_id, person_id
    FROM account_ties JOIN member_identity_clusters USING (member_uuid)
)
SELECT o.override_id, w.person_id, count(*) AS line_count, max(l.commit_date) AS commit_date,
       o.updated_at > max(l.commit_date) AS after_commit
FROM judged_overrides o
JOIN owners w ON w.academic_partner_id = o.academic_partner_id AND w.student_id = o.student_external_id
JOIN member_identity_clusters m ON m.person_id = w.person_id
JOIN committed_lines l ON l.member_uuid = m.member_uuid AND l.term_code = o.term_code
WHERE o.status = 'unmatched' AND l.commit_date IS NOT NULL
GROUP BY o.override_id, w.person_id, o.updated_at

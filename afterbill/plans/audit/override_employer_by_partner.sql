WITH matches AS (
    SELECT o.override_id, p.employer_uuid, p.ep_name, p.academic_partner_id = o.academic_partner_id AS own
    FROM audited_overrides o
    LEFT JOIN committed_people p ON p.student_id = o.student_external_id
)
SELECT override_id, count(*) AS listing_rows, count(DISTINCT m.employer_uuid) FILTER (own) AS employers,
       CASE WHEN employers = 1 THEN min(m.employer_uuid) FILTER (own) END AS employer_uuid,
       CASE WHEN employers = 1 THEN min(m.ep_name) FILTER (own) END AS ep_name,
       count(DISTINCT m.employer_uuid) - employers AS foreign_employers
FROM matches m
GROUP BY override_id

SELECT coalesce(e.employer_uuid, 'unassigned') AS recipient, min(e.ep_name) AS ep_name, count(*) AS record_count,
       min(v.updated_at) AS first_updated_at, max(v.updated_at) AS last_updated_at
FROM override_verdicts v
JOIN override_employer_by_partner e USING (override_id)
WHERE v.status = 'late'
GROUP BY recipient

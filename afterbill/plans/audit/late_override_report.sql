SELECT * EXCLUDE (override_id, created_at)
FROM override_listing
WHERE override_id IN (SELECT override_id FROM override_verdicts WHERE status = 'late')

SELECT override_id, key, updated_at, commit_date, late_seconds,
       CASE WHEN updated_at > commit_date THEN 'after_commit' ELSE 'after_creation' END AS late_rule
FROM override_verdicts
WHERE status = 'late'

SELECT override_id, key, updated_at, commit_date, line_created_at, payment_reason, status, late_seconds
FROM judged_overrides

SELECT key, override_id, updated_at, tuition_eligible
FROM audited_overrides
WHERE key IS NOT NULL AND updated_at IS NOT NULL AND tuition_eligible IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY updated_at DESC, override_id DESC) = 1

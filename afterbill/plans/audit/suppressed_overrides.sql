SELECT override_id, key, updated_at, tuition_eligible, payment_reason,
       (epoch_us(updated_at) - epoch_us(overdue_since)) // 1000000 AS overdue_seconds
FROM judged_overrides
WHERE status = 'suppressed'

WITH late_keys AS (
    SELECT key, commit_date, payment_reason, count(*) AS late_overrides, min(updated_at) AS first_late_at
    FROM judged_overrides
    WHERE status = 'late' AND key IS NOT NULL
    GROUP BY ALL
), last_rulings AS (
    SELECT key, override_id, tuition_eligible
    FROM audited_overrides
    WHERE tuition_eligible IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY updated_at DESC, override_id DESC) = 1
)
SELECT k.*, r.override_id, r.tuition_eligible,
       CASE WHEN r.tuition_eligible IS NULL THEN 'review'
            WHEN k.payment_reason IN ('Full Payment Facilitated', 'Hit Annual TA Cap', 'Hit funding cap')
            THEN if(r.tuition_eligible, 'none', 'recover')
            WHEN k.payment_reason IN ('Ineligible', 'Did Not Meet Corporate Requirement(s)')
            THEN if(r.tuition_eligible, 'pay', 'none')
            ELSE 'review' END AS action
FROM late_keys k
LEFT JOIN last_rulings r ON r.key = k.key

WITH variant_names AS (
    SELECT unnest(['derived_cap_agrees', 'use_created_at', 'null_keys_unmatched', 'null_dates_last', 'first_commit'])
        AS rule_variant
), picked AS (
    SELECT rule_variant, term_code || '_' || student_id AS key,
           commit_date, payment_reason, created_at
    FROM committed_lines, variant_names
    WHERE key IS NOT NULL OR rule_variant != 'null_keys_unmatched'
    QUALIFY row_number() OVER (
        PARTITION BY rule_variant, key
        ORDER BY (commit_date IS NULL) = (rule_variant IN ('null_dates_last', 'first_commit')),
                 epoch_us(commit_date) * if(rule_variant = 'first_commit', 1, -1),
                 created_at DESC NULLS FIRST, payment_reason NULLS LAST
    ) = 1
), asked AS (
    SELECT *, if(rule_variant = 'use_created_at', created_at, updated_at) AS logged_at
    FROM judged_overrides, variant_names
)
SELECT o.rule_variant, o.status AS base_status,
       CASE WHEN o.permitted THEN 'permitted'
            WHEN l.rule_variant IS NULL THEN 'unmatched'
            WHEN o.logged_at IS NULL OR l.created_at IS NULL THEN 'incomparable'
            WHEN o.logged_at > l.commit_date OR (o.reason = 'mp3override' AND o.logged_at > l.created_at) THEN
                CASE WHEN a.payment_reason IS NOT NULL THEN 'suppressed'
                     WHEN o.rule_variant = 'derived_cap_agrees' AND o.tuition_eligible
                          AND l.payment_reason = 'Hit funding cap' THEN 'suppressed'
                     ELSE 'late' END
            WHEN l.commit_date IS NULL THEN 'incomparable'
            ELSE 'on_time' END AS new_status,
       count(*) AS overrides
FROM asked o
LEFT JOIN picked l ON l.rule_variant = o.rule_variant AND l.key IS NOT DISTINCT FROM o.key
LEFT JOIN agreeing_rulings a ON a.tuition_eligible = o.tuition_eligible AND a.payment_reason = l.payment_reason
GROUP BY ALL

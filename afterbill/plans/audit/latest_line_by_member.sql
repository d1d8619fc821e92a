SELECT term_code || '_' || member_uuid AS key, commit_date, payment_reason, created_at
FROM committed_lines
QUALIFY row_number() OVER (
    PARTITION BY key
    ORDER BY commit_date DESC NULLS FIRST, created_at DESC NULLS FIRST, payment_reason NULLS LAST
) = 1

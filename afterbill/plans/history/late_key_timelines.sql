WITH happenings(key, happened_at, stage, event, detail) AS (
    SELECT term_code || '_' || student_id, created_at, 1, 'line_created', source FROM committed_lines
    UNION ALL
    SELECT term_code || '_' || student_id, commit_date, 2, 'line_committed', source FROM committed_lines
    UNION ALL
    SELECT key, updated_at, 3, 'override', status FROM override_verdicts
)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY happened_at, stage, detail) AS seq,
       happened_at, event, detail, count(*) AS copies
FROM happenings
WHERE happened_at IS NOT NULL AND key IN (SELECT key FROM override_verdicts WHERE status = 'late')
GROUP BY key, happened_at, stage, event, detail

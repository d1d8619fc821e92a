WITH late_entries AS (
    SELECT 'override' AS kind, academic_partner_id, late_seconds FROM judged_overrides WHERE status = 'late'
    UNION ALL
    SELECT 'flag', f.academic_partner_id, v.late_seconds
    FROM flag_verdicts v JOIN payor_control_flags f ON f.id = v.flag_id
    WHERE v.status = 'late'
)
SELECT kind, academic_partner_id, count(*) AS entries,
       count(*) FILTER (late_seconds < 86400) AS under_1d,
       count(*) FILTER (late_seconds >= 86400 AND late_seconds < 7 * 86400) AS under_7d,
       count(*) FILTER (late_seconds >= 7 * 86400 AND late_seconds < 30 * 86400) AS under_30d,
       count(*) FILTER (late_seconds >= 30 * 86400 AND late_seconds < 90 * 86400) AS under_90d,
       count(*) FILTER (late_seconds >= 90 * 86400) AS from_90d,
       median(late_seconds) AS median_seconds, max(late_seconds) AS max_seconds
FROM late_entries
GROUP BY kind, academic_partner_id

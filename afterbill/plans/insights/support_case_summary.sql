WITH entries AS (
    SELECT true AS is_override, id, comment AS body, created_at,
           id IN (SELECT override_id FROM override_verdicts WHERE status = 'late') AS late
    FROM tuition_eligibility_overrides
    UNION ALL
    SELECT false, id, description, created_at, id IN (SELECT flag_id FROM flag_verdicts WHERE status = 'late')
    FROM payor_control_flags
), mentions AS (
    SELECT DISTINCT * EXCLUDE (body), unnest(regexp_extract_all(body, '/case/(C[0-9]{10})/view', 1)) AS case_id
    FROM entries
)
SELECT case_id, count(*) FILTER (is_override) AS overrides, count(*) FILTER (NOT is_override) AS flags,
       count(*) FILTER (is_override AND late) AS overrides_late,
       count(*) FILTER (NOT is_override AND late) AS flags_late,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM mentions
GROUP BY case_id

WITH approvals AS (
    SELECT key, count(*) AS flags, (coalesce(sum(approved_amount), 0) * 100)::BIGINT AS approved_cents
    FROM active_control_flags
    WHERE key IS NOT NULL
    GROUP BY key
)
SELECT a.*, count(l.cost_cents - l.funded_cents) AS priced_lines,
       sum(l.cost_cents - l.funded_cents)::BIGINT AS unfunded_cents,
       CASE WHEN priced_lines = 0 THEN 'unpriced'
            WHEN a.approved_cents > unfunded_cents THEN 'over'
            WHEN a.approved_cents = unfunded_cents THEN 'equal'
            ELSE 'under' END AS outcome
FROM approvals a
LEFT JOIN committed_lines l ON l.term_code || '_' || l.member_uuid = a.key
GROUP BY a.key, a.flags, a.approved_cents

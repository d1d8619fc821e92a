WITH monthly AS (
    SELECT f.academic_partner_id, date_trunc('month', timezone('UTC', f.created_at))::DATE AS month_start,
           count(*) AS flags, coalesce(sum(f.approved_amount), 0)::BIGINT AS approved_cents,
           count(*) FILTER (v.status = 'late') AS late_flags,
           coalesce(sum(f.approved_amount) FILTER (v.status = 'late'), 0)::BIGINT AS late_cents,
           coalesce(sum(f.approved_amount) FILTER (v.status = 'unmatched'), 0)::BIGINT AS unmatched_cents
    FROM flag_verdicts v
    JOIN payor_control_flags f ON f.id = v.flag_id
    WHERE f.created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(late_cents) OVER (PARTITION BY academic_partner_id, year(month_start) ORDER BY month_start))::BIGINT
              AS late_cents_ytd
FROM monthly

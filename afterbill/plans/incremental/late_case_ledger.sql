WITH runs AS (
    SELECT run, timezone('UTC', run::TIMESTAMP) AS run_at, lead(run) OVER (ORDER BY run) AS next_run
    FROM (SELECT unnest(['2024-01-01', '2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01'])::DATE AS run)
), picked AS (
    SELECT run, term_code || '_' || student_id AS key, commit_date, payment_reason, created_at
    FROM committed_lines JOIN runs ON commit_date < run_at
    QUALIFY row_number() OVER (
        PARTITION BY run, key
        ORDER BY commit_date DESC, created_at DESC NULLS FIRST, payment_reason NULLS LAST
    ) = 1
), cases AS (
    SELECT o.override_id, o.key, min(r.run) AS first_run, max(r.run) AS last_run, count(*) AS runs_late
    FROM audited_overrides o
    JOIN runs r ON o.updated_at < r.run_at
    JOIN picked l ON l.run = r.run AND l.key IS NOT DISTINCT FROM o.key
    ANTI JOIN agreeing_rulings a ON a.tuition_eligible = o.tuition_eligible AND a.payment_reason = l.payment_reason
    WHERE NOT o.permitted AND l.created_at IS NOT NULL
      AND (o.updated_at > l.commit_date OR (o.reason = 'mp3override' AND o.updated_at > l.created_at))
    GROUP BY o.override_id, o.key
)
SELECT c.*, r.next_run AS resolved_run,
       CASE WHEN r.next_run IS NOT NULL THEN 'resolved'
            WHEN c.first_run = r.run THEN 'new'
            ELSE 'open' END AS case_status
FROM cases c
JOIN runs r ON r.run = c.last_run

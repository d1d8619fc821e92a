WITH marked AS (
    SELECT invoice_id, coalesce(funded_cents, 0) AS cents,
           term_code || '_' || student_id IN (SELECT key FROM override_verdicts WHERE status = 'late')
           OR term_code || '_' || member_uuid IN (SELECT key FROM flag_verdicts WHERE status = 'late') AS touched
    FROM invoice_charges
)
SELECT invoice_id, count(*) AS charges, sum(cents)::BIGINT AS funded_cents,
       count(*) FILTER (touched) AS touched_charges, (sum(cents) FILTER (touched))::BIGINT AS touched_funded_cents
FROM marked
GROUP BY invoice_id
HAVING touched_charges > 0

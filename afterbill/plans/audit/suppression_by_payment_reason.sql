SELECT payment_reason,
       count(*) FILTER (tuition_eligible) AS eligible,
       count(*) FILTER (NOT tuition_eligible) AS ineligible,
       count(*) FILTER (tuition_eligible IS NULL) AS undecided,
       count(*) FILTER (status = 'suppressed') AS suppressed,
       count(*) FILTER (status = 'late') AS late
FROM judged_overrides
WHERE status IN ('late', 'suppressed')
GROUP BY payment_reason

SELECT term_code, member_uuid,
       count(*) FILTER (source = 'term') AS term_lines,
       count(*) FILTER (source = 'invoice') AS invoice_lines,
       count(*) FILTER (source = 'legacy') AS legacy_lines,
       sum(funded_cents)::BIGINT AS funded_cents, min(commit_date) AS first_commit, max(commit_date) AS last_commit
FROM committed_lines
WHERE term_code IS NOT NULL AND member_uuid IS NOT NULL
  AND payment_reason IN ('Full Payment Facilitated', 'Hit Annual TA Cap', 'Hit funding cap')
GROUP BY term_code, member_uuid
HAVING count(DISTINCT source) > 1

SELECT source, payment_reason, count(*) AS line_count, count(*) - count(commit_date) AS undated,
       sum(cost_cents)::BIGINT AS cost_cents, sum(funded_cents)::BIGINT AS funded_cents
FROM committed_lines
GROUP BY source, payment_reason

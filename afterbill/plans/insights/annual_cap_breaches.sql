WITH running AS (
    SELECT member_uuid, source, commit_date, funded_cents AS cents,
           year(timezone('UTC', commit_date))::INTEGER AS commit_year,
           sum(funded_cents) OVER (PARTITION BY member_uuid, commit_year ORDER BY commit_date) AS so_far
    FROM committed_lines
    WHERE member_uuid IS NOT NULL AND commit_date IS NOT NULL AND funded_cents IS NOT NULL
)
SELECT member_uuid, commit_year, sum(cents)::BIGINT AS funded_cents, funded_cents - 525000 AS excess_cents,
       count(DISTINCT source) AS sources, min(commit_date) FILTER (so_far > 525000) AS crossed_at
FROM running
GROUP BY member_uuid, commit_year
HAVING excess_cents > 0

WITH ranked AS (
    SELECT *, term_code || '_' || student_id AS key,
           rank() OVER (PARTITION BY key ORDER BY commit_date DESC NULLS FIRST) AS place,
           max(commit_date) OVER (PARTITION BY key) AS newest
    FROM committed_lines
)
SELECT key, commit_date, count(*) AS tied_lines, count(DISTINCT (payment_reason, created_at)) AS variants,
       CASE WHEN commit_date IS NULL THEN max(newest) END AS hidden_commit_date
FROM ranked
WHERE place = 1
GROUP BY key, commit_date
HAVING variants > 1 OR hidden_commit_date IS NOT NULL

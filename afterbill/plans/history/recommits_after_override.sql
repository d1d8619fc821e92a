SELECT o.id AS override_id, c.key,
       max(c.commit_date) FILTER (c.commit_date < o.updated_at) AS previous_commit,
       min(c.commit_date) FILTER (c.commit_date >= o.updated_at) AS next_commit,
       count(*) FILTER (c.commit_date < o.updated_at) AS commits_before,
       (epoch_us(next_commit) - epoch_us(o.updated_at)) // 1000000 AS wait_seconds
FROM tuition_eligibility_overrides o
JOIN (SELECT DISTINCT term_code || '_' || student_id AS key, commit_date FROM committed_lines) c
  ON c.key = o.term_code || '_' || o.student_external_id
GROUP BY o.id, c.key, o.updated_at
HAVING previous_commit IS NOT NULL AND next_commit IS NOT NULL

SELECT p.permitted_key, count(v.override_id) AS overrides, count(*) FILTER (v.status = 'late') AS hidden_late,
       max(v.updated_at) AS last_updated_at,
       CASE WHEN overrides = 0 THEN 'unused' WHEN hidden_late = 0 THEN 'idle' ELSE 'hiding' END AS effect
FROM (SELECT DISTINCT permitted_key FROM permitted_keys WHERE permitted_key IS NOT NULL) p
LEFT JOIN verdicts_before_allow_list v ON v.key = p.permitted_key
GROUP BY p.permitted_key

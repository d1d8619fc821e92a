WITH unused AS (
    SELECT permitted_key FROM permitted_keys EXCEPT SELECT key FROM override_verdicts
), entries AS (
    SELECT *, translate(split_part(permitted_key, ',', 1), 'abcdefghijklmnopqrstuvwxyz _', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                  AS skeleton
    FROM unused
)
SELECT e.permitted_key, v.key AS suggested_key, count(*) AS overrides,
       count(*) FILTER (v.status = 'late') AS late_overrides
FROM entries e
JOIN override_verdicts v ON translate(v.key, 'abcdefghijklmnopqrstuvwxyz _', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = e.skeleton
WHERE e.skeleton != ''
GROUP BY e.permitted_key, v.key

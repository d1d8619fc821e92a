WITH rulings AS (
    SELECT *, term_code || '_' || student_external_id AS key,
           lag(tuition_eligible) OVER in_order AS earlier, lead(id) OVER in_order IS NULL AS stands
    FROM tuition_eligibility_overrides
    WHERE key IS NOT NULL AND tuition_eligible IS NOT NULL AND updated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY key ORDER BY updated_at, id)
)
SELECT key, count(*) AS overrides, count(*) FILTER (earlier != tuition_eligible) AS reversals,
       count(DISTINCT actor_id) AS actors, max(id) FILTER (stands) AS final_override_id,
       max(tuition_eligible) FILTER (stands) AS final_eligible
FROM rulings
GROUP BY key
HAVING reversals > 0

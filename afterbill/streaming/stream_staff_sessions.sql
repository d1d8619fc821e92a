WITH gaps AS (
    SELECT *, epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER (PARTITION BY actor_id ORDER BY updated_at) AS gap
    FROM tuition_eligibility_overrides
    WHERE actor_id IS NOT NULL AND updated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY actor_id ORDER BY updated_at) AS sitting FROM gaps
)
SELECT actor_id, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS overrides,
       count(*) FILTER (tuition_eligible) AS granted
FROM numbered
GROUP BY actor_id, sitting

WITH quarters AS (
    SELECT date_trunc('quarter', timezone('UTC', updated_at))::DATE AS quarter_start, actor_id,
           override_logged_by AS last_name, count(*) AS overrides, count(*) FILTER (status = 'late') AS late
    FROM judged_overrides
    WHERE updated_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY quarter_start ORDER BY late DESC))::INTEGER AS place,
       late / sum(late) OVER (PARTITION BY quarter_start) AS late_share
FROM quarters
WHERE late > 0
QUALIFY place <= 5

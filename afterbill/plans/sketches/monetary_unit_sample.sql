WITH laid_out AS (
    SELECT id AS flag_id, approved_amount AS approved_cents,
           (sum(approved_amount) OVER (ORDER BY id))::BIGINT AS cumulative_cents
    FROM payor_control_flags
    WHERE deleted_at IS NULL AND approved_amount > 0
), points AS (
    SELECT unnest(generate_series(125000, max(cumulative_cents), 500000)) AS cent FROM laid_out
)
SELECT f.*, count(*) AS hits
FROM laid_out f
JOIN points p ON p.cent > f.cumulative_cents - f.approved_cents AND p.cent <= f.cumulative_cents
GROUP BY ALL

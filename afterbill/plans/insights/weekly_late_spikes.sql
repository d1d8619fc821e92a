WITH busy AS (
    SELECT academic_partner_id, date_trunc('week', timezone('UTC', updated_at))::DATE AS week_start, count(*) AS late
    FROM judged_overrides
    WHERE status = 'late'
    GROUP BY ALL
), calendar AS (
    SELECT academic_partner_id,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM busy
    GROUP BY academic_partner_id
), filled AS (
    SELECT academic_partner_id, week_start, coalesce(late, 0) AS late
    FROM calendar LEFT JOIN busy USING (academic_partner_id, week_start)
)
SELECT *, CASE WHEN count(*) OVER earlier = 8 THEN avg(late) OVER earlier END AS baseline,
       coalesce(late >= 3 AND late > 3 * baseline, false) AS is_spike
FROM filled
WINDOW earlier AS (PARTITION BY academic_partner_id ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)

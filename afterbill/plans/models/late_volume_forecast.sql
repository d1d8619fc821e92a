WITH busy AS (
    SELECT academic_partner_id, date_trunc('month', timezone('UTC', updated_at))::DATE AS month_start, count(*) AS late
    FROM judged_overrides
    WHERE status = 'late'
    GROUP BY ALL
), calendar AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) - 1 AS x
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
          FROM busy)
), trends AS (
    SELECT academic_partner_id, max(month_start) AS last_month, max(x) AS last_x,
           CASE WHEN last_x > 0 THEN regr_slope(coalesce(late, 0), x) ELSE 0 END AS slope,
           avg(coalesce(late, 0)) - slope * avg(x) AS intercept
    FROM calendar
    CROSS JOIN (SELECT DISTINCT academic_partner_id FROM busy)
    LEFT JOIN busy USING (academic_partner_id, month_start)
    GROUP BY academic_partner_id
)
SELECT academic_partner_id, (last_month + to_months(ahead))::DATE AS month_start, slope,
       greatest(intercept + slope * (last_x + ahead), 0) AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM trends)

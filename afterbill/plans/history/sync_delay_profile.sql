WITH changes AS (
    SELECT *, count(*) AS copies, epoch_us(synced_at) - epoch_us(set_on) AS delay FROM line_item_states GROUP BY ALL
), compared AS (
    SELECT *, max(set_on) OVER (PARTITION BY student_term_line_item_id ORDER BY epoch_us(synced_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM changes
)
SELECT timezone('UTC', synced_at)::DATE AS sync_day, sum(copies)::BIGINT AS deliveries, count(*) AS events,
       count(*) FILTER (set_on IS NULL) AS undated, count(*) FILTER (delay > 86400000000) AS over_1d,
       count(*) FILTER (student_term_line_item_id IS NOT NULL AND newest_before > set_on) AS out_of_order,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM compared
GROUP BY sync_day

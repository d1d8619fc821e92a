SELECT CASE grouping(academic_partner_id, term_code) WHEN 0 THEN 'term' WHEN 1 THEN 'partner' ELSE 'total' END AS level,
       academic_partner_id, term_code, count(*) AS overrides,
       count(*) FILTER (status = 'late') AS late,
       count(*) FILTER (status = 'suppressed') AS suppressed,
       count(*) FILTER (status = 'on_time') AS on_time,
       count(*) FILTER (status = 'unmatched') AS unmatched,
       count(*) FILTER (status = 'incomparable') AS incomparable,
       count(*) FILTER (status = 'permitted') AS permitted,
       late / nullif(late + suppressed + on_time, 0) AS late_rate
FROM judged_overrides
GROUP BY ROLLUP (academic_partner_id, term_code)

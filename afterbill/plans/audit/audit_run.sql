SELECT 'late_override_report' AS report, count(*) AS row_count FROM late_override_report
UNION ALL
SELECT 'late_flag_report', count(*) FROM late_flag_report
UNION ALL
SELECT 'unmatched_flag_report', count(*) FROM unmatched_flag_report

SELECT * REPLACE (if(permitted, 'permitted', status) AS status),
       CASE WHEN status = 'late' AND NOT permitted
            THEN (epoch_us(updated_at) - epoch_us(overdue_since)) // 1000000 END AS late_seconds
FROM verdicts_before_allow_list

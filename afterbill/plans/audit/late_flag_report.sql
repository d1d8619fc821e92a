SELECT * EXCLUDE (flag_id)
FROM active_control_flags
WHERE flag_id IN (SELECT flag_id FROM flag_verdicts WHERE status = 'late')

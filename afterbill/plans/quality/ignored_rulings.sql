SELECT r.*, v.commit_date, v.payment_reason, c.finding
FROM standing_rulings r
JOIN override_verdicts v ON v.override_id = r.override_id AND v.status = 'on_time'
JOIN contradicted_rulings c ON c.tuition_eligible = r.tuition_eligible AND c.payment_reason = v.payment_reason

SELECT flag_id, key, commit_date, status FROM flag_verdicts

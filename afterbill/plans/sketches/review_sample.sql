SELECT override_id, academic_partner_id, status, count(*) OVER (PARTITION BY academic_partner_id, status) AS group_size,
       group_size / least(group_size, 10) AS weight
FROM judged_overrides
QUALIFY row_number() OVER (PARTITION BY academic_partner_id, status ORDER BY sha256('review:' || override_id)) <= 10

WITH in_force AS (
    SELECT * FROM payor_control_flags WHERE created_at < coalesce(deleted_at, 'infinity')
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY term_code, member_uuid ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT term_code, member_uuid, unnest([created_at, deleted_at]) AS valid_from FROM in_force)
    WHERE valid_from IS NOT NULL
)
SELECT p.*, count(*) AS flags, coalesce(sum(f.approved_amount), 0)::BIGINT AS approved_cents
FROM periods p
JOIN in_force f ON f.term_code = p.term_code AND f.member_uuid = p.member_uuid
WHERE f.created_at <= p.valid_from AND p.valid_from < coalesce(f.deleted_at, 'infinity')
GROUP BY p.term_code, p.member_uuid, p.valid_from, p.valid_to
HAVING flags > 1

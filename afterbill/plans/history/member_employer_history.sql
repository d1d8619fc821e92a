WITH sightings AS (
    SELECT l.member_uuid, d.created_at, d.id, p.employer_uuid,
           lag(p.employer_uuid) OVER (PARTITION BY l.member_uuid ORDER BY d.created_at, d.id) AS earlier
    FROM payment_decisions d
    JOIN decision_payload_extract p ON p.decision_id = d.id
    JOIN student_term_line_items l ON l.id = d.student_term_line_item_id
    WHERE p.status = 'ok' AND d.created_at IS NOT NULL AND l.member_uuid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (employer_uuid IS DISTINCT FROM earlier)
                  OVER (PARTITION BY member_uuid ORDER BY created_at, id) AS seq
    FROM sightings
)
SELECT member_uuid, seq, employer_uuid, count(*) AS decisions, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY member_uuid ORDER BY seq) AS valid_to
FROM numbered
GROUP BY member_uuid, seq, employer_uuid

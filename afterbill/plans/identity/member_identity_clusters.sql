WITH RECURSIVE links AS (
    SELECT DISTINCT a.member_uuid AS one, b.member_uuid AS other
    FROM account_ties a JOIN account_ties b USING (academic_partner_id, student_id)
), reach(member_uuid, other) AS (
    SELECT member_uuid, member_uuid FROM account_ties
    UNION
    SELECT r.member_uuid, l.other FROM reach r JOIN links l ON l.one = r.other
), persons AS (
    SELECT member_uuid, min(other) AS person_id, count(*) AS accounts FROM reach GROUP BY member_uuid
), id_counts AS (
    SELECT person_id, count(DISTINCT (academic_partner_id, student_id))
               FILTER (academic_partner_id IS NOT NULL AND student_id IS NOT NULL) AS student_ids
    FROM persons JOIN account_ties USING (member_uuid)
    GROUP BY person_id
)
SELECT member_uuid, person_id, accounts, student_ids FROM persons JOIN id_counts USING (person_id)
